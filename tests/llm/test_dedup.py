"""Passage, line and near-duplicate removal against brute force."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tablesync.llm import near_dups, passage_dedup
from tablesync.llm.line_dedup import drop_repeated_lines
from tablesync.llm.near_dups import connected_components, keep_one_per_group, near_duplicates
from tablesync.llm.passage_dedup import remove_repeated_passages
from tests.llm.conftest import rows_of

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def distinct(docs):
    return list(dict.fromkeys(rows_of(docs)))


@pytest.mark.parametrize("unit", [20_000, 3])
def test_passages(odd_docs, no_docs, monkeypatch, unit):
    monkeypatch.setattr(passage_dedup, "UNIT", unit)
    seen, expected = set(), set()
    for doc_id, text in distinct(odd_docs):
        data, mask = text.encode(), bytearray(len(text.encode()))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                mask[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = len([part for part in bytes(mask).split(b"\0") if part])
        expected.add((doc_id, len(data), sum(mask), runs, bytes(b for b, m in zip(data, mask, strict=True) if not m)))
    found = remove_repeated_passages(odd_docs).collect()
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert len(found) == odd_docs.count()
    assert remove_repeated_passages(no_docs).count() == 0


def test_suffix_array():
    data = random.Random(3).choices([0, 1, 255], k=4000)  # also bytes that end a string elsewhere
    starts = list(range(0, 3990, 3))
    order, same = passage_dedup.suffix_array(np.array(data, np.uint8), np.array(starts), 6)
    heads = [bytes(data[i : i + 6]) for i in starts]
    assert order.tolist() == sorted(range(len(starts)), key=heads.__getitem__)
    assert same.tolist() == [k > 0 and heads[i] == heads[order[k - 1]] for k, i in enumerate(order)]


def test_lines(odd_docs, no_docs):
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    first = {}
    for doc_id, text in rows_of(odd_docs):
        for line in text.split("\n"):
            first.setdefault(key(line), doc_id)
    expected = []
    for doc_id, text in rows_of(odd_docs):
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == doc_id]
        expected.append((doc_id or -1, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = drop_repeated_lines(odd_docs)
    assert set(odd_docs.columns) <= set(found.columns)
    assert sorted((r.doc_id or -1, r.n_lines, r.n_dropped, r.text or "") for r in found.collect()) == sorted(expected)
    assert drop_repeated_lines(no_docs).count() == 0


def shingles(text, n):
    words = text.translate(LOWER).split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def components(rows, n, percent):
    sets = [shingles(text, n) for _, text in rows]
    label = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return [(doc_id, len(s), rows[x][0]) for (doc_id, _), s, x in zip(rows, sets, label, strict=True)]


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 1024), (5, 80, 2)])
def test_near_duplicates(odd_docs, no_docs, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_dups, "BLOCK", block)
    monkeypatch.setattr(near_dups, "PIVOT_MEMBERS", block)
    found = near_duplicates(odd_docs, words, percent / 100)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()} == set(components(distinct(odd_docs), words, percent))
    assert near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs):
    kept = keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = {component for _, _, component in components(distinct(odd_docs), 5, 80)}
    assert {r.doc_id for r in kept.select("doc_id").collect()} == groups and kept.count() == len(groups)


def test_connected_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7)]
    found = defaultdict(set)
    for row in connected_components(spark.createDataFrame(links, "node long, to long")).collect():
        found[row.component].add(row.node)
    assert dict(found) == {0: set(range(41)), 100: {100, 101, 102}}

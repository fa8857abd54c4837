"""Infilling texts, byte-pair round trips and source terms against plain versions."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import tiktoken

from tablesync.llm.byte_pairs import SPLIT, decode_documents, encode_documents, read_ranks
from tablesync.llm.fill_in_middle import MAX_ERROR, RankIndex, fill_in_middle, restored_text
from tablesync.llm.source_terms import source_divergence
from tests.llm.conftest import rows_of


def rearranged(doc_id, text, share):
    words = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(x % (len(words) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(words[:first]), "".join(words[first:second]), "".join(words[second:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return doc_id, len(words), "plain", None, None, text
    made = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(words), made[0], len(prefix), len(middle), made[1]


def test_infilling_equals_a_plain_version(spark, odd_docs, no_docs):
    marked = spark.createDataFrame([(900, "a <P> b c"), (901, "ends <"), (902, " \t "), (903, "é" * 50_000 + " b")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(marked)
    for share in (50, 100):
        made = fill_in_middle(docs, share=share)
        found = made.withColumn("restored", restored_text(made.text, made.form)).collect()
        expected = [rearranged(i, t, share) for i, t in rows_of(docs)]
        assert sorted(map(repr, [tuple(r)[:6] for r in found])) == sorted(map(repr, expected))
        assert sorted(r.restored for r in found) == sorted(t for _, t in rows_of(docs))
        assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0


def test_rank_index_is_exact():
    rng = np.random.default_rng(5)
    steps = np.concatenate([rng.integers(1, 9, 20_000), rng.zipf(1.3, 5_000).clip(max=10**6), np.zeros(10, np.int64)])
    for values in (np.cumsum(steps), np.array([7]), np.zeros(0, np.int64)):
        index = RankIndex(values)
        assert (index[np.arange(len(values))] == values).all()
    assert len(RankIndex(np.arange(100_000) * 3).first) < 30 and MAX_ERROR < 128


def test_byte_pairs_equal_the_library(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    ranks = {token.encode("latin-1"): rank for token, rank in read_ranks(path).items()}
    library = tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    found = decode_documents(encode_documents(odd_docs, path), path).collect()
    expected = [(i or -1, np.array(library.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in rows_of(odd_docs)]
    assert sorted((r.doc_id or -1, bytes(r.ids), bytes(r.decoded)) for r in found) == sorted(expected)
    assert all(r.n_tokens * 4 == len(r.ids) for r in found)
    assert decode_documents(encode_documents(no_docs, path), path).count() == 0


def divergence(docs, min_docs, top):
    held, counts, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        langs[lang].add(source)
    rows = []
    for lang, sources in langs.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        whole = Counter()
        for source in sources:
            whole.update(counts[lang, source])

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for source in sources:
            pairs = [(-sum(abs(p[source][t] - p[s][t]) for t in kept), s) for s in sources if s != source]
            terms = [(q[t] - p[source][t], t) for t in kept if counts[lang, source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                rows += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


def test_source_terms_equal_a_plain_version(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr("tablesync.llm.source_terms.BLOCK_CELLS", 300)
    monkeypatch.setattr("tablesync.llm.source_terms.BLOCK_TERMS", 5)
    rows = [(r.lang or "", f"s{i % 4}", r.text or "") for i, r in enumerate(odd_docs.select("lang", "text").collect())]
    rows += [("en", "s9", None), ("xx", None, None), ("xx", "a", "--"), ("en", "s1", "x-x-X Foo/foo,foo'é")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5)
    plain = [(lang, source or "", text or "") for lang, source, text in rows]
    for min_docs in (1, 3, 12):
        assert sorted(map(tuple, source_divergence(docs, min_docs, top=20).collect())) == divergence(plain, min_docs, 20)
    assert source_divergence(no_docs).count() == 0

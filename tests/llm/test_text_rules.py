"""Quality rules, decontamination, chat formatting and page languages."""

import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from tablesync.llm.chat_format import conversation_digests, escape, format_conversations, read_conversations, unescape
from tablesync.llm.decontamination import ItemAutomaton, find_passages, remove_passages
from tablesync.llm.language_id import identify_languages, visible_text
from tablesync.llm.quality import binomial_tail, certified_cutoffs, judge_quality, keep_good_documents
from tests.llm.conftest import rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 0, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    found = judge_quality(odd_docs, labels).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.kept) for r in found)
    expected = Counter()
    for doc_id, text in rows_of(odd_docs):
        m = measures(text)
        expected[(doc_id, *m, m[0] >= 10 and 100 * m[4] <= 20 * m[0])] += 1
    assert got == expected  # too few labels for a cutoff
    kept = keep_good_documents(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.kept for r in found)
    assert keep_good_documents(no_docs, labels).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.05), (3, 40, 0.05), (20, 300, 0.05), (40, 5000, 0.01)]
    for k, n, p in cases:
        got = spark.range(1).select(binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert math.isclose(got, sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_cutoffs_part_junk_and_spare_good_documents(spark):
    """Made-up measures: in 'en' junk is full of symbols; 'de' has too few labels to prove anything."""
    rows = [(i, "en" if i < 1000 else "de", 100, 500, 250 if i % 4 == 0 else i % 7, 0, 0, 10, 5) for i in range(1020)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_lines long")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(1020)], "doc_id long, quality int")
    assert {r.stratum: 0.02 <= r.cutoff < 0.5 for r in certified_cutoffs(table, labels).collect()} == {"en": True}


def test_passages_of_items_are_found_and_removed(odd_docs, no_docs, spark, monkeypatch):
    texts = dict(rows_of(odd_docs))
    items = [(1, " ".join(texts[1].split()[5:30])), (2, "one"), (2, None), (None, "b" * 40), (3, ""), (4, texts[7])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    normal = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def expected(text):
        words, hit, found = normal.findall(text.lower()), set(), set()
        for item, passage in items:
            own = normal.findall((passage or "").lower())
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item)
        return len(words), len(hit), tuple(sorted(i for i in found if i is not None))

    for block in (500_000, 10):
        monkeypatch.setattr("tablesync.llm.decontamination.BLOCK_WORDS", block)
        found = find_passages(odd_docs, benchmark).collect()
        got = sorted((r.doc_id or -1, r.n_words, sum(s["end"] - s["start"] for s in r.hits), tuple(r.hit_items)) for r in found)
        assert got == sorted((i or -1, *expected(t)) for i, t in rows_of(odd_docs))
    clean = remove_passages(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert all(expected(text)[1] == 0 for _, text in rows_of(clean))
    assert {i for i, t in rows_of(odd_docs) if expected(t)[1] == 0} <= {i for i, _ in rows_of(clean)}
    assert remove_passages(no_docs, benchmark).count() == 0


def test_automaton_names_short_items():
    automaton = ItemAutomaton([(1, [b"a", b"b", b"a", b"b"]), (2, [b"b", b"a"]), (3, [b"c"])], window=3)
    assert automaton.match([b"x", b"b", b"a", b"b", b"c"]) == ([(1, 5)], {1, 2, 3})
    assert automaton.match([b"a", b"b", b"x"]) == ([], set())


def test_conversations_come_back(spark):
    """Made-up turns full of control strings, with nulls, ties and repeated rows."""
    nasty = ["<|end|>", r"<\|end|>", r"<\\|text|>x", "[INST]", r"[\/INST]", "</s><s>", "<<|turn|>", "", "é|>\n", None]
    turns = [(1, i, "assistant" if i % 3 else "user<|text|>", t, "extra") for i, t in enumerate(nasty)]
    turns += [(2, None, None, "b", "x"), (2, 1, "assistant", "z", "x"), (2, 1, "assistant", "a", "x"), (2, 1, "assistant", "a", "x"), (None, 0, "user", "hi", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted string")
    read = {r.conv_id: r for r in read_conversations(format_conversations(table)).collect()}
    assert [(t["role"], t["text"]) for t in read[1].turns] == [(r, t or "") for _, _, r, t, _ in turns[:10]]
    assert "".join(read[1].learned) == "".join(t or "" for _, _, r, t, _ in turns[:10] if r == "assistant")
    assert [t["text"] for t in read[2].turns] == ["b", "a", "a", "z"] and read[2].learned == ["a", "a", "z"]
    assert read[2].formatted.count("<|turn|>") == 2  # turns of one role share a block
    assert [t["text"] for t in read[None].turns] == ["hi"]
    assert {r.conv_id: r.n_turns for r in conversation_digests(table).collect()} == {1: 10, 2: 4, None: 1}
    assert conversation_digests(table.limit(0)).count() == 0
    same = table.select("text", escape("text").alias("safe")).select("text", "safe", unescape("safe").alias("back"))
    assert all(r.text == r.back and not re.search(r"<\||</?s>|\[/?INST\]", r.safe or "") for r in same.collect())


def test_page_languages_on_unseen_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    unseen = docs.where("doc_id % 2 = 1 AND length(text) > 200").select(
        F.col("doc_id").alias("page_id"), "lang", F.format_string("https://%s.example.com/x", "lang").alias("url"),
        F.concat(F.lit("<html lang='xx'><script>the of and</script><p>"), F.substring("text", 1, 400)).alias("html"))
    found = identify_languages(unseen.drop("lang"), docs.where("doc_id % 2 = 0")).withColumnRenamed("lang", "found").join(unseen, "page_id")
    assert found.count() == unseen.count()
    assert found.where("lang = found").count() >= 0.97 * found.count()
    # Made-up pages: no text, no address, nothing at all.
    empty = spark.createDataFrame([(1, None, None), (1, "", "<html lang=fr></html>"), (None, "//h", "")], "page_id long, url string, html string")
    assert identify_languages(empty, docs).count() == 3
    assert [r.lang for r in identify_languages(empty, docs.limit(0)).collect()] == [None] * 3
    assert identify_languages(empty.limit(0), docs).count() == 0


def test_visible_text_in_linear_time():
    hidden = re.compile(rb"<!--.*?-->|<(script|style|nav|noscript)\b.*?</\1\s*>", re.DOTALL | re.IGNORECASE)
    parts = [b"<!--", b"-->", b"<script>", b"</script >", b"<NAV x", b"</nav>", b"<", b">", b" a ", b"<b>", b"</scripts>", b"-", b"<style", b"</style"]
    rng = random.Random(2)
    for _ in range(3000):
        html = b"".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert visible_text(html) == re.sub(rb"<[^>]*>", b" ", hidden.sub(b" ", html)), html
    started = time.process_time()
    for part in (b"<", b"<!--", b"<script ", b"<nav></script>"):
        visible_text(part * (10_000_000 // len(part)))  # made up to take long where markup is never closed
    assert time.process_time() - started < 60

"""Token counts, token files and packing against the tokenizer libraries."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablesync.llm.huffman import Codebook, code_lengths
from tablesync.llm.packing import difference, pack_documents
from tablesync.llm.token_counts import count_tokens
from tablesync.llm.token_files import read_token_files, token_file_index, write_token_files
from tests.llm.conftest import rows_of


def ids_of(path, text):
    return [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0]


def test_counts_equal_the_libraries(odd_docs, no_docs, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in count_tokens(odd_docs, path).collect())
    assert found == sorted((i or -1, len(t.encode()), len(model.encode(t))) for i, t in rows_of(odd_docs))
    assert count_tokens(no_docs, path).count() == 0

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    found = sorted((r.doc_id or -1, r.n_tokens) for r in count_tokens(odd_docs, path).collect())
    assert found == sorted((i or -1, len(ids_of(path, t)) - 1) for i, t in rows_of(odd_docs))


def test_token_files_round_trip(odd_docs, no_docs, tokenizers_dir, tmp_dir, spark, monkeypatch):
    monkeypatch.setattr("tablesync.llm.token_files.FILE_IDS", 3000)
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    write_token_files(odd_docs, f"{tmp_dir}/set", path)
    expected = [(i, np.array(ids_of(path, t), "<u4").tobytes()) for i, t in rows_of(odd_docs)]
    found = read_token_files(spark, f"{tmp_dir}/set").collect()
    assert len({r.file_no for r in found}) > 2
    order = sorted(found, key=lambda r: (r.file_no, r.doc_id is not None, r.doc_id or 0))
    assert [r.doc_id for r in order] == [i for i, _ in expected]
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in found) == sorted((i or -1, ids) for i, ids in expected)

    at = 0
    for row in sorted(token_file_index(spark, f"{tmp_dir}/set").collect(), key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens
    write_token_files(no_docs, f"{tmp_dir}/none", path)
    assert token_file_index(spark, f"{tmp_dir}/none").count() == 0


def test_code_is_optimal_and_limited():
    rng = np.random.default_rng(3)
    for size, limit in ((1, 3), (2, 1), (5, 3), (300, 9), (300, 20)):
        counts = rng.zipf(1.3, size).clip(max=10**9)
        lengths = code_lengths(counts, limit)
        assert lengths.max() <= limit and (0.5**lengths).sum() <= 1
        ids = np.repeat(np.arange(size) * 3, np.minimum(counts, 50))
        rng.shuffle(ids)
        texts = np.array([1, len(ids) - 1]) if len(ids) > 1 else np.array([1])
        book = Codebook(np.arange(size) * 3, lengths)
        data, words, marks, _ = book.encode(ids, texts)
        assert (book.decode(data, words, texts, marks) == ids).all()
    # Without a limit that binds, the cost is that of plain Huffman coding: 1, 1, 2, 4 need 3, 3, 2 and 1 bits.
    assert sorted(code_lengths(np.array([1, 1, 2, 4]), 8)) == [1, 2, 3, 3]


def test_packing_keeps_every_id_once(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    pieces = pack_documents(odd_docs.dropDuplicates(["doc_id"]), path, capacity=128, piece=32).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, bytes(p.ids), p.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    texts = {i: t for i, t in rows_of(odd_docs)}
    for doc_id, parts in documents.items():
        ids = np.array(ids_of(path, texts[doc_id]), "<u4")
        assert b"".join(part for _, part, _ in sorted(parts)) == ids.tobytes()
        assert {n for _, _, n in parts} == {len(ids)}
    assert len(documents) == len(texts)
    assert len(sequences) * 128 < 1.1 * sum(p.length for p in pieces)
    assert zlib.crc32(b"") == 0 and pack_documents(no_docs, path).count() == 0


def test_differencing_balances():
    sizes = np.random.default_rng(1).integers(1, 100, 400)
    groups = difference(sizes, 16)
    sums = np.bincount(groups, sizes, 16)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 2
    assert difference(np.array([5, 5, 5, 5]), 2).tolist().count(0) == 2

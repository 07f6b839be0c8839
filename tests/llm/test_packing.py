import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderloom.llm import jobs
from orderloom.llm.packing import BestFitPacker, pack_documents
from orderloom.llm.tokens import build_token_encoder
from tests.llm.documents import documents, make_edge_case_rows, generate_text


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        yield from (
            (doc_id, start, ids[start : start + capacity].tobytes(), len(ids))
            for start in range(0, len(ids), capacity)
        )


def get_sequence_lengths(chunks, capacity):
    """Return each sequence's length, asserting that its chunks are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(spark, name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *"aZJs,.!#'<|=1 \n\t",
        "É",
        "Σ",
        "İ",
        "ß",
        "̌",
        "̸",
        " ",
        "\x1c",
        "🙂",
        "'LL",
        "<|endoftext|>",
    ]
    encode = build_token_encoder(spark, get_tokenizer_path(name))
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(10)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    packer = BestFitPacker(capacity=10, max_open=2)
    closed_windows = [
        [window.items for window in packer.place(size, size)]
        for size in (6, 7, 2, 5, 4)
    ]
    assert closed_windows == [[], [], [], [[(7, 0), (2, 7)]], [[(6, 0), (4, 6)]]]
    assert [window.fill for window in packer.open] == [5]


def test_best_fit_breaks_ties_by_most_recently_used_window():
    packer = BestFitPacker(capacity=10, max_open=2)
    *_, [closed_window] = (
        packer.place(item, size)
        for item, size in (("first", 6), ("last", 6), ("rest", 4))
    )
    assert closed_window.items == [("last", 0), ("rest", 6)]


def test_packs_each_token_exactly_once_on_edge_cases(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(300)
    ]
    chunks = pack_documents(
        documents(spark, rows, "ids", "offset"),
        get_tokenizer_path(),
        2,
        128,
        open_windows=8,
    ).collect()
    actual = Counter(
        (chunk.doc_id, chunk.start, bytes(chunk.ids), chunk.doc_tokens)
        for chunk in chunks
    )
    assert actual == Counter(compute_expected_chunks(rows, 128))
    assert all(
        len(chunk.ids) == 4 * chunk.length for chunk in chunks
    ) and get_sequence_lengths(chunks, 128)


def test_merges_partial_sequences_across_partitions(spark):
    docs = documents(spark, [(doc_id, "the cat") for doc_id in range(40)]).repartition(
        20
    )
    assert get_sequence_lengths(
        pack_documents(docs, get_tokenizer_path(), 2).collect(), 4096
    ) == [120]


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 2).count() == 0


def test_packs_all_sample_data_with_little_padding(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    chunks = jobs.packed_sequences(spark, sample_dir).collect()
    expected = Counter(
        (*chunk[:2], zlib.crc32(chunk[2]), chunk[3])
        for chunk in compute_expected_chunks(rows, 4096)
    )
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.ids_crc32, chunk.doc_tokens)
            for chunk in chunks
        )
        == expected
    )
    assert np.mean(get_sequence_lengths(chunks, 4096)) > 0.98 * 4096

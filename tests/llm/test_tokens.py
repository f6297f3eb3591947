"""Token IDs match the ``tokenizers`` library and round-trip through the token store."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from forecourt.llm import queries, tokens
from forecourt.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from forecourt.llm.token_store import (
    fetch_tokens,
    open_token_store,
    stored_keys,
    write_token_store,
)
from forecourt.session import session_settings
from tests.llm.support import CLUSTER_CONF, documents, edge_case_rows, random_text
from tests.support import rows

# Synthetic fragments whose boundaries could cause incorrect pre-tokenization splits.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎     　.,'×é字😀\x00",
    *[
        " ",
        " ",
        "\n",
        "'s",
        "'ll",
        "the",
        "Word",
        "à",
        "ß",
        "÷",
        "ſ",
        "12",
        "é",
        "<|endoftext|>",
    ],
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(
    spark, tokenizer_dir, monkeypatch, file
):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 500)
    rng = random.Random(4)
    path = str(tokenizer_dir / file)
    encoder = tokens.load_encoder(spark, path, end_id=7)
    reference = Tokenizer.from_file(path)
    for batch_size in (1, 3000, 3000):
        texts = ["".join(rng.choices(FRAGMENTS, k=n % 14)) for n in range(batch_size)]
        ids, lengths = encoder.encode(pa.array(["not in the slice", *texts])[1:])
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


@pytest.mark.parametrize("size", [1, 2, 3, 17, 100_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.arange(size) * 2**40 - 5
    pilots = find_pilots(keys)
    assert sorted(
        compute_slots(keys, pilots[compute_buckets(keys, size)], size)
    ) == list(range(size))


def test_store_writes_raw_ids_in_order_and_supports_key_lookup(
    spark, encoder, plain_ids, tmp_path
):
    corpus = [
        *edge_case_rows(),
        *[(n * n % 997 - 2000, random_text(n, n % 40)) for n in range(400)],
    ]
    store_dir = tmp_path / "odd [name] 100%"
    expected = {}
    for doc_id, text in sorted((n, text or "") for n, text in corpus if n is not None):
        expected.setdefault(doc_id, plain_ids(text))
    with session_settings(spark, CLUSTER_CONF):
        write_token_store(
            documents(spark, corpus, "shard"), str(store_dir), encoder, 60
        )
    store = open_token_store(spark, str(store_dir))
    assert len(store.shard_files) > 1 and len(store.index_files) > 1

    raw_ids = np.concatenate(
        [np.fromfile(store_dir / name, "<u2") for name in store.shard_files]
    )
    assert raw_ids.tolist() == [token for ids in expected.values() for token in ids]
    assert all(store.get(doc_id).tolist() == ids for doc_id, ids in expected.items())
    assert all(store.get(doc_id) is None for doc_id in range(200))

    lookup_keys = [*list(expected)[::3], 900, 900, 901, 12345, None]
    fetched = rows(
        fetch_tokens(store, documents(spark, [(n, None) for n in lookup_keys]))
    )
    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    assert [(*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in fetched] == [
        (n, offsets[n], len(ids), ids)
        for n, ids in expected.items()
        if n in lookup_keys
    ]


def test_store_uses_32_bits_for_large_ids_and_rejects_overwrite(
    spark, plain_ids, tmp_path
):
    docs = documents(spark, [(1, "Hello")])
    encoder = tokens.load_encoder(spark, end_id=70_000)
    store = write_token_store(docs, str(tmp_path), encoder)
    assert store.get(1).tolist() == [*plain_ids("Hello")[:-1], 70_000]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), encoder)


def test_empty_input_creates_empty_store(spark, encoder, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert store.get(1) is None and stored_keys(spark, store).collect() == []
    assert fetch_tokens(store, documents(spark, [(1, None)])).collect() == []


def test_query_returns_offset_length_and_checksum_per_document(
    spark, data_root, plain_ids
):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    encoded = [plain_ids(text) for text in table["text"].to_pylist()]
    offsets = accumulate(map(len, encoded), initial=0)
    assert rows(queries.stored_tokens(spark, str(data_root / "sf0.001"))) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in zip(table["doc_id"].to_pylist(), offsets, encoded)
    ]

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    read_stored_rows,
)
from tests.support import sort_rows, collect_sorted_rows
from wayfold.llm import queries
from wayfold.llm.batches import offsets
from wayfold.llm.prefix_table import PrefixTable
from wayfold.llm.tokens import decode_documents, encode_documents, round_trip


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def merge_greedily(symbols, piece_to_id, scores):
    pieces = [(symbol,) for symbol in symbols]
    while candidates := [
        (-scores[piece_to_id[a + b]], pos)
        for pos, (a, b) in enumerate(pairwise(pieces))
        if a + b in piece_to_id
    ]:
        pos = min(candidates)[1]
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    return [piece_to_id[piece] for piece in pieces]


def test_prefix_table_matches_greedy_bpe_with_tied_and_unordered_scores():
    rng = random.Random(1)
    for _ in range(30):
        merged_pieces = {
            tuple(rng.choices(range(3), k=rng.randint(2, 5))) for _ in range(50)
        }
        id_to_piece = dict(enumerate([(0,), (1,), (2,), *sorted(merged_pieces)]))
        scores = [float(rng.randrange(8)) for _ in id_to_piece]
        texts = [rng.choices(range(3), k=length) for length in [*range(1, 30), 300]]
        table = PrefixTable(id_to_piece, scores)
        ids, boundaries = table.encode(
            np.concatenate(texts), offsets(list(map(len, texts)))
        )
        piece_to_id = {piece: token_id for token_id, piece in id_to_piece.items()}
        expected = [merge_greedily(text, piece_to_id, scores) for text in texts]
        assert [
            ids[start:end].tolist() for start, end in pairwise(boundaries)
        ] == expected


def test_encoding_matches_sentencepiece_on_edge_case_texts(model, library):
    rng = random.Random(2)
    pieces = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    texts = [
        *pieces,
        *[" " * n + suffix for n in range(70) for suffix in ("", "the", "\n", "▁1")],
    ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(2000)]
    texts += [
        "".join(rng.choices(" \t\r\n=-.aeé漢😀𝒳\x00﻿", k=60)) for _ in range(1000)
    ]
    texts += [pattern * 20_001 for pattern in (" ", "a", "=", "ab", "-=")]
    encoded = model.encode(texts)
    assert encoded.to_pylist() == library.encode(texts)
    assert model.decode(encoded).to_pylist() == library.decode(encoded.to_pylist())


def test_decoding_matches_sentencepiece_on_arbitrary_ids(spark, model, library):
    rng = random.Random(3)
    id_pool = [0, *range(3, 300), 28705, 31999]
    sequences = [[1, *rng.choices(id_pool, k=rng.randrange(9)), 2] for _ in range(500)]
    rows = [*enumerate(sequences), (500, None), (501, [272, None, -1, 10**6])]
    result = decode_documents(
        create_df(spark, rows, "doc_id long, ids array<int>"), model
    )
    assert collect_sorted_rows(result, "doc_id", "decoded") == [
        *enumerate([*library.decode(sequences), "", "the"])
    ]


def test_handles_edge_case_rows(spark, model, library):
    rows = make_edge_case_rows(random.Random(4))
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = sort_rows(
        (doc_id, library.encode(text), text, "extra") for doc_id, text in filled_rows
    )
    docs = create_documents_df(spark, rows)
    for result in (
        round_trip(docs, model),
        decode_documents(encode_documents(docs, model), model),
    ):
        assert (
            collect_sorted_rows(result, "doc_id", "ids", "decoded", "tokens")
            == expected
        )


def test_handles_empty_table_and_empty_texts(spark, model):
    assert round_trip(create_documents_df(spark, []), model).collect() == []
    assert collect_sorted_rows(
        round_trip(create_documents_df(spark, [(1, "")]), model), "ids", "decoded"
    ) == [([], "")]


def test_query_matches_sentencepiece(spark, city_dir, library):
    expected = []
    for doc_id, text in sorted(
        read_stored_rows(city_dir, "documents", "doc_id", "text")
    ):
        ids = library.encode(text)
        digest_inputs = (",".join(map(str, ids)), library.decode(ids))
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_digests(spark, city_dir)) == expected

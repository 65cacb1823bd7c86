from __future__ import annotations

import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from huddle.llm import queries
from huddle.llm.pieces import decode_pieces, encode_pieces
from huddle.llm.token_counts import count_tokens
from huddle.llm.viterbi import MergeLattice
from huddle.runtime import create_local_dataframe
from tests.llm.plain import collect_by_doc_id, get_physical_plan, prose

_EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\xa0 \0'.,-_09sİßΣé́語🙂𓀀▁",
    "   ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "=" * 9,
]


def load_reference_encoder(name: str, tokenizer_dir: str | None = None):
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(6)
    texts = [
        None,
        "",
        " ",
        "a" * 3_000,
        " " * 1_500 + "x",
        "語" * 900,
        "<|endoftext|>" * 99,
        prose(rng, 15_000),
    ]
    texts += [
        f"{prose(rng, 40)} {'ab' * 200} {prose(rng, 40)}",
        *("x y" * size for size in range(99, 125)),
    ]
    return texts + [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(1, 700)))
        for _ in range(120)
    ]


def write_sentencepiece_model(
    output_dir, pieces: list[tuple[str, float, int]], model_type: int
) -> str:
    """Write a minimal SentencePiece model from (text, score, type) tuples, without byte fallback pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    serialized_pieces = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in pieces
    )
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    (output_dir / "own.model").write_bytes(
        b"".join(encode_field(1, piece) for piece in serialized_pieces) + specs
    )
    return "own.model"


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(make_docs, name):
    texts = make_edge_case_texts()
    reference_encode = load_reference_encoder(name)
    docs = make_docs([*enumerate(texts), (7, texts[7]), (None, "nameless")])
    counts_df = count_tokens(docs, name, chunk_chars=300, overlap_chars=64)
    expected = {
        doc_id: (len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == expected


def test_counts_plain_prose_in_single_scan(make_docs):
    counts_df = count_tokens(
        make_docs([prose(random.Random(0), 40_000)]), queries.WORD_TOKENIZER
    )
    assert get_physical_plan(counts_df).count("FileScan") == 1


def test_token_counts_query_flags_documents_over_limit(spark, sample_dir, sample_texts):
    reference_encode = load_reference_encoder(queries.WORD_TOKENIZER)
    expected_counts = {
        doc_id: len(reference_encode(text)) for doc_id, text in sample_texts.items()
    }
    actual = collect_by_doc_id(
        queries.token_counts(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (count, count > 2048) for doc_id, count in expected_counts.items()
    }


def test_bpe_ids_match_sentencepiece_and_round_trip(make_docs):
    texts = make_edge_case_texts()
    reference_encode = load_reference_encoder(queries.PIECE_MODEL)
    round_trip_df = decode_pieces(
        encode_pieces(make_docs(texts), queries.PIECE_MODEL), queries.PIECE_MODEL
    )
    expected = {
        doc_id: (reference_encode(text or ""), (text or "").replace("▁", " "), "mine")
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(round_trip_df, "ids", "text", "score") == expected
    assert "Exchange" not in get_physical_plan(round_trip_df)


@pytest.mark.parametrize("model_type, across_words", [(1, []), (2, []), (1, ["a▁b"])])
def test_custom_unigram_and_bpe_models_match_sentencepiece(
    make_docs, tmp_path, model_type, across_words
):
    rng = random.Random(model_type)
    random_pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcé", k=rng.randint(1, 4)))
        for _ in range(150)
    }
    pieces = [
        (piece, -rng.randint(64, 640) / 64, 1)
        for piece in sorted({*"▁abcé", *random_pieces, *across_words})
    ]
    name = write_sentencepiece_model(tmp_path, [("<unk>", 0.0, 2), *pieces], model_type)
    texts = [
        "".join(rng.choices("aabbcé  ?語", k=rng.randint(0, 60))) for _ in range(300)
    ]
    reference_encode = load_reference_encoder(name, str(tmp_path))
    assert collect_by_doc_id(
        encode_pieces(make_docs(texts), name, str(tmp_path)), "ids"
    ) == dict(enumerate(map(reference_encode, texts)))


def test_shared_prefixes_are_computed_once():
    class CountingLattice(MergeLattice):
        steps = 0

        def _best_step(self, *args):
            self.steps += 1
            return super()._best_step(*args)

    lattice = CountingLattice(
        {"t": -9, "e": -9, "a": -9, "m": -9, "te": -2, "ea": -1, "eam": -3}
    )
    assert list(lattice.segment(["te", "tea", "team", "tem"])) == [
        ["te"],
        ["t", "ea"],
        ["t", "eam"],
        ["te", "m"],
    ]
    assert lattice.steps == 5


def test_decodes_null_special_and_invalid_ids(spark):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    hello_ids = processor.encode("Hello you")
    lead_byte_id = processor.piece_to_id("<0xE2>")
    ids_df = create_local_dataframe(
        spark,
        enumerate([None, [1, *hello_ids, None, 2], [0], [-1], [lead_byte_id]]),
        "doc_id long, ids array<int>",
    )
    unknown_text = processor.decode([0])
    assert collect_by_doc_id(decode_pieces(ids_df, queries.PIECE_MODEL), "text") == {
        0: "",
        1: "Hello you",
        2: unknown_text,
        3: unknown_text,
        4: "�",
    }


def test_rejects_user_defined_pieces(make_docs, tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(
            make_docs(["a"]),
            write_sentencepiece_model(
                tmp_path, [("<unk>", 0.0, 2), ("<x>", 0.0, 4)], 1
            ),
            str(tmp_path),
        )


def test_handles_empty_input_duplicate_rows_and_null_ids(make_docs):
    assert count_tokens(make_docs([]), queries.WORD_TOKENIZER).collect() == []
    assert queries.encode_with_round_trip_check(make_docs([])).collect() == []
    result_df = queries.encode_with_round_trip_check(
        make_docs([(1, "a"), (1, "a"), (None, None)])
    ).select("doc_id", "n_tokens", "round_trip")
    assert result_df.orderBy("doc_id").collect() == [
        (None, 0, True),
        (1, 1, True),
        (1, 1, True),
    ]


def test_piece_ids_query_matches_sentencepiece(spark, sample_dir, sample_texts):
    reference_encode = load_reference_encoder(queries.PIECE_MODEL)
    actual = collect_by_doc_id(
        queries.piece_ids(spark, sample_dir), "ids", "round_trip"
    )
    assert actual == {
        doc_id: (reference_encode(text), True) for doc_id, text in sample_texts.items()
    }

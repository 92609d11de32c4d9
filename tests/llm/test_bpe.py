import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from broadsheet.llm import bpe
from broadsheet.llm.word_end_codec import WordEndCodec
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, make_random_text

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
CODEC = WordEndCodec.from_json(TOKENIZER_PATH.read_text("utf-8"))

FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "the",
        "ing",
        "aaaa",
        "!!",
        "42",
    ],
    *[
        " ",
        "\n",
        "\u00a0",
        "\u0085",
        "\u3000",
        "\x1c",
        "e\u0301",
        "\u0301",
        "\u1100\u1161",
    ],
    *["İ", "ΟΔΟΣ", "ß", "½", "漢字", "👩\u200d👧"],
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3)), max_size=12
).map("".join)


def ids_of(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.load(spark)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(texts):
    ids = CODEC.merge(CODEC.streams(pa.array(texts)))

    assert ids.to_pylist() == list(map(ids_of, texts))
    assert CODEC.spell(ids).to_pylist() == REFERENCE_TOKENIZER.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_encoding_of_all_latin1_pairs_matches_reference_tokenizer():
    texts = [
        " ".join(chr(first) + chr(second) for second in range(256))
        for first in range(256)
    ]

    assert CODEC.merge(CODEC.streams(pa.array(texts))).to_pylist() == list(
        map(ids_of, texts)
    )


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_stream_can_be_split_at_any_byte(text):
    [stream] = CODEC.streams(pa.array([text])).to_pylist()

    for offset in [
        offset for offset in range(1, len(stream)) if stream[offset] != ord(" ")
    ]:
        left, right = (
            ids.values.to_numpy()
            for ids in CODEC.merge(pa.array([stream[:offset], stream[offset:]]))
        )
        assert CODEC.concatenate(left, right).tolist() == ids_of(text)


@pytest.mark.parametrize("leaf_bytes", [37, bpe.LEAF_BYTES])
def test_edge_cases_and_long_unsplit_texts_match_reference_tokenizer(
    spark, vocabulary, leaf_bytes
):
    letters = make_random_text(0, 6000).translate(
        str.maketrans("0123456789 ", "etaoinshrdl")
    )
    unsplit = ["a" * 20_001, "=" * 777, letters, "漢字😀" * 3000]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*unsplit, " " * 20_000, "".join(FRAGMENTS) * 200], 100),
        (100, unsplit[0]),
    ]

    actual = bpe.encode_and_decode(
        make_documents_df(spark, rows), vocabulary, leaf_bytes
    ).collect()

    assert Counter(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == Counter(
        (
            doc_id,
            tuple(ids_of(text)),
            REFERENCE_TOKENIZER.decode(ids_of(text), skip_special_tokens=False),
        )
        for doc_id, text in rows
    )


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    id_lists = [
        ids_of("Héllo,  WORLD😀<|endoftext|>"),
        [-1, None, *ids_of("ok"), 10**6],
        [],
        None,
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")

    decoded_df = ids_df.select(
        *[decode(F.col("ids"), vocabulary) for decode in (bpe.decode, bpe.decode_text)]
    )

    raw_texts, readable_texts = zip(*decoded_df.collect())
    assert raw_texts == (
        REFERENCE_TOKENIZER.decode(id_lists[0], skip_special_tokens=False),
        "ok</w>",
        "",
        "",
    )
    assert readable_texts == ("héllo , world 😀 <|endoftext|>", "ok", "", "")


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, vocabulary):
    assert bpe.encode(make_documents_df(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="marks the ends of words"):
        bpe.Vocabulary.load(spark, str(TOKENIZER_PATH.with_name("byte_bpe_50k.json")))

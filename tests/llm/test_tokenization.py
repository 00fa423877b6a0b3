import os
import random
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from loadledger.llm import queries
from loadledger.llm.byte_bpe import ByteBpe
from loadledger.llm.text import text_key, utf8_bytes
from loadledger.llm.tokenization import (
    content_defined_chunks,
    decode_documents,
    encode_documents,
    encode_shared_chunks,
)
from tests.llm.brute_force import sha256
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    load_sample_table,
)
from tests.support import create_df, get_sample_folder

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "'",
    "'ll",
    "s",
    "the",
    "ing",
    "12",
    "!",
    "é",
    "😀",
    "語",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|end",
    " ",
    " ",
    "\x1c",
    "\x85",
    "᠎",
    "\U0001e900",
]


def generate_edge_case_text(rng, num_fragments):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_append_matches_reference_tokenizer_at_every_split_point(bpe, tokenizer):
    rng = random.Random(5)
    for text in [generate_edge_case_text(rng, 60) for _ in range(40)] + [
        "a" * 300 + " " * 300 + "b c"
    ]:
        for split_point in range(len(text) + 1):
            ids = bpe.encode(text[:split_point].encode())
            bpe.append(ids, bpe.encode(text[split_point:].encode()))
            assert list(ids) == get_token_ids(tokenizer, text)


def test_encoding_matches_reference_tokenizer_across_unicode_planes(bpe, tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, sys.maxunicode, 97),
    ]
    for code_point in code_points:
        text = "a{0}1{0}!{0} {0}{0}s".format(chr(code_point))
        assert list(bpe.encode(text.encode())) == get_token_ids(tokenizer, text), hex(
            code_point
        )


def test_rejects_non_byte_level_tokenizer(spark, tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_documents_with_shared_chunks_match_reference_tokenizer(
    spark, bpe, tokenizer, at_scale
):
    rng = random.Random(6)
    passages = [generate_edge_case_text(rng, 400) for _ in range(4)] + [
        generate_text(0, 300)
    ]
    texts = [
        "".join(p[rng.randrange(200) :] for p in rng.sample(passages, 3))
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " " * 20_000]
    encoded_df = encode_documents(
        create_documents_df(spark, texts), bpe, chunk_bytes=40, round_trip=True
    )
    expected = [(get_token_ids(tokenizer, text), text or "") for text in texts]
    assert collect_sorted_by_id(encoded_df, "ids", "decoded") == expected


def test_shared_passage_is_encoded_once_regardless_of_offset(spark, bpe, tokenizer):
    passage = generate_text("shared", 3000)
    docs_df = create_documents_df(
        spark,
        [
            f"{generate_text(n, n)} {passage} {generate_text(-n, 500)}"
            for n in range(1, 30)
        ],
    )
    texts_df = docs_df.select(
        text_key("text").alias("key"),
        F.hash("doc_id").alias("holder"),
        utf8_bytes("text").alias("data"),
    )
    shared_chunks_df = encode_shared_chunks(
        texts_df, content_defined_chunks(texts_df, 256), bpe
    )
    num_tokens = shared_chunks_df.agg(F.sum(octet_length("tokens")) / 4).first()[0]
    assert num_tokens == pytest.approx(len(get_token_ids(tokenizer, passage)), rel=0.08)


def test_decoding_matches_reference_tokenizer_for_arbitrary_ids(spark, bpe, tokenizer):
    rng = random.Random(7)
    id_lists = [
        [rng.randrange(limit) for _ in range(30)]
        for limit in [256, 50_257, 60_000] * 20
    ]
    rows = [*enumerate([*id_lists, [], None, [None, 50_256]])]
    decoded_df = decode_documents(create_df(spark, rows, "n int, ids array<int>"), bpe)
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_sorted_by_id(decoded_df, "decoded") == [
        *expected,
        "",
        "",
        "<|endoftext|>",
    ]


def test_round_trip_is_lossless_on_sample_data(spark, tokenizer):
    digests_df = queries.token_round_trip(spark, get_sample_folder("sf0.001"))
    expected = [
        (len(ids), sha256(",".join(map(str, ids)).encode()), sha256(text.encode()))
        for text in load_sample_table("documents", "sf0.001")["text"]
        for ids in [get_token_ids(tokenizer, text)]
    ]
    assert (
        collect_sorted_by_id(digests_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )

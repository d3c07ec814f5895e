"""Test the tokenization automaton against reference BPE merging and the `tokenizers` library."""

import json
import os
import random
from itertools import product
from pathlib import Path

import pytest
import tokenizers

from slicehouse.llm.bpe import Tokenizer
from slicehouse.llm.token_automaton import TokenAutomaton
from slicehouse.llm.word_splitting import UNSTABLE_UNICODE_PATTERN
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, get_physical_plan
from tests.support import to_multiset, create_df

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TRICKY_TEXTS = [
    "It's 1,024 o'clock!! They'LL say: ΟΔΟΣ İstanbul e\u0301 ẞ ǅ ½ ٣",
    "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|><|endoftext|> <|endof",
    "aaaaaaaaaaa !!!!!!!!!!!!! hahahahahaha $$$$$$$ ......... </w> \x85\u2028\ufeff",
    "\u1c89\u088f a\u0898\u0323 \U00010940 👩‍👩‍👧",
    "ab" * 20_000 + "a" * 5001,
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_bpe_merge(symbols, alphabet_size, merges):
    tokens = list(symbols)
    for token, pair in enumerate(merges, start=alphabet_size):
        i = 0
        while i < len(tokens) - 1:
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [token]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    alphabet_size = 2 + seed % 2
    merges = []
    vocab = [(symbol,) for symbol in range(alphabet_size)]
    while len(merges) < 12:
        left, right = (int(len(vocab) * rng.random() ** 2) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile(alphabet_size, merges)

    for _ in range(200):
        word = rng.choices(range(alphabet_size), k=rng.randint(0, 25))
        assert automaton.encode(word) == reference_bpe_merge(
            word, alphabet_size, merges
        )
    for path in product(range(len(vocab)), repeat=3):
        word = [symbol for token in path for symbol in vocab[token]]
        assert automaton.accepts(path) == (
            reference_bpe_merge(word, alphabet_size, merges) == list(path)
        )


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_token_ids_and_decoded_text_match_tokenizers_library(spark, small_dir, name):
    stable_chars = [
        chr(code)
        for code in range(0x10000)
        if not UNSTABLE_UNICODE_PATTERN.match(chr(code))
    ]
    texts = [
        *TRICKY_TEXTS,
        " ".join(f"A{character}\u0323b{character}!" for character in stable_chars),
    ]
    texts += [
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, *ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    actual_df = Tokenizer.from_file(spark, tokenizer_path(name)).round_trip(
        create_documents_df(spark, rows)
    )
    assert to_multiset(
        (doc_id, *ids, text) for doc_id, ids, text in actual_df.collect()
    ) == to_multiset(expected)


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = Tokenizer.from_file(spark, f"file://{tokenizer_path(BYTE_LEVEL)}")
    rows = [*enumerate(TRICKY_TEXTS), *EDGE_CASE_ROWS]
    decoded_df = tokenizer.decode(tokenizer.encode(create_documents_df(spark, rows)))
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert tokenizer.encode(create_documents_df(spark, [])).isEmpty()

    invalid_rows = [(1, None), (2, [64, None, -1, 10**6, 65]), (3, [127])]
    decoded_df = tokenizer.decode(
        create_df(spark, "doc_id bigint, token_ids array<int>", invalid_rows)
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert to_multiset(decoded_df) == to_multiset([(1, ""), (2, "ab"), (3, "\ufffd")])


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    definition = {
        "model": {"type": "BPE", "dropout": 0.1},
        "decoder": None,
        "added_tokens": [],
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        Tokenizer.from_file(spark, str(tmp_path / "tokenizer.json"))

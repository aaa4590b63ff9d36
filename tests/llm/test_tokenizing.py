"""Test that word-by-word encoding produces the same token IDs as encoding the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from taplake.llm.texts import Texts
from taplake.llm.tokenizing import Encoder, tokenizer_file

FRAGMENTS = [
    *" \n\t\r.,'!aZ7éΣ日🍺\x00\x1f\xa0",
    *map(chr, (0x301, 0x2003, 0x3000)),
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


def assert_same_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    batch = Texts.of(pa.array(texts, pa.string()))
    ids, offsets = encoder.encode(batch)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(batch).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_splitting_and_cache_eviction_preserve_token_ids(name):
    encoder = Encoder(tokenizer_file(name), most_remembered=50)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def check(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check()


def test_tokenizer_with_start_marker_encodes_text_without_splitting(tmp_path):
    tokenizer = Tokenizer(
        models.BPE({symbol: token_id for token_id, symbol in enumerate("^ one")}, [])
    )
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(str(tmp_path / "marked.json"))
    assert_same_ids(
        Encoder(str(tmp_path / "marked.json")), tokenizer, ["one no one", None, "no"]
    )

import random
import sys

import pytest
from tokenizers import Tokenizer

from tagloom.llm import token_counts


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        return token_counts.MergeCounter(file.read())


def test_counts_match_the_library(spark, tokenizer_file):
    rng = random.Random(3)
    glue = [" ", "  ", "\n ", " \n", "\t", "", " \x1c ", "　", "<|endoftext|>"]
    words = ["don't", "été", "x1y2", "...", "日本", "Wörter", "՘", "👩‍👩‍👧", "'ll", "aaaaaaaaa", "ΣΑΣ"]
    texts = ["".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.choice([1, 30, 900]))) for _ in range(150)]
    texts += ["", None, " ", "<|endoftext|>", "<|endoftext|><|endoftext|> a", "ab" * 60_000, " " * 50_000 + "a", "word " * 60_000, "a", "a"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "n_tokens")
    found = dict(df.select("n_tokens", token_counts.count_tokens(df["text"], tokenizer_file)).collect())
    library = Tokenizer.from_file(tokenizer_file)
    assert found == {i: len(library.encode(text or "", add_special_tokens=False)) for i, text in enumerate(texts)}


def test_every_character_is_cut_like_the_library(counter):
    for code in (c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000):
        text = "a{0} {0}1{0}{0}!{0}  b".format(chr(code))
        if token_counts.SETTLED.fullmatch(text):
            assert counter.split(text) == [text[a:b] for _, (a, b) in counter.library_cut.pre_tokenize_str(text)], hex(code)


def test_words_are_forgotten_when_too_many(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 3)
    counter.words.clear()
    counter.after_space.clear()
    texts = ["one two three four five", "five,six,one"] * 3
    assert [counter.count_text(text) for text in texts] == [5, 5] * 3
    assert len(counter.words) <= 3 and len(counter.after_space) <= 3


def test_empty_table(spark, tokenizer_file):
    df = spark.createDataFrame([], "text string")
    assert df.select(token_counts.count_tokens(df["text"], tokenizer_file)).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.MergeCounter('{"model": {"type": "Unigram"}, "pre_tokenizer": null, "normalizer": null}')

"""Word-wise token ids against the tokenizer on whole texts."""

from __future__ import annotations

import os

import pyarrow as pa

from orderstar.llm import token_files
from orderstar.llm.token_files import WordEncoder

#: Deliberately odd texts, made up for the test.
ODD = [
    None, "", "km² x² a½ ΟΔΟΣ İstanbul", "a. b, 1. ½. ². é. É, x-. ,, .. . , a.. <|endoftext|>. don't. it's, A. THE, The. the",
    "é. ́. 漢. ａ. ß. ẞ. İ. ı. ǅ, 'S. 's, x's. ١.",
    "\u0a5e)' \u0a5e. \u0130\u0130 \u0130). Don't!! (word) é&&&. ½%% x***. ''s 's' end<|endoftext|>... \u1100\u1161 ﬁ ǅ a\u0301!",
]


def test_words_give_the_ids_of_whole_texts():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, bounds = encoder.encode(pa.array(ODD))
    whole = encoder.tokenizer.encode_batch([t or "" for t in ODD], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [e.ids for e in whole]
    assert encoder.count(pa.array(ODD)).tolist() == [len(e.ids) for e in whole]


def test_new_words_are_encoded_many_at_a_time():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    calls, whole = [], encoder._whole
    encoder._whole = lambda words: calls.extend(words) or whole(words)
    text = "Straße élan naïve, Größe!! plain (words) señor."
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(calls) == ["!!", "(words", ")", ",", "."]


def test_latin_words_skip_normalizing():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Straße élan NAÏVE Größe plain señor the Ÿ Ångström K ºµ"
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    full, letters, slow = encoder.tokenizer, encoder._letters, []
    encoder._letters = lambda words, tokenizer: slow.extend(words if tokenizer is full else []) or letters(words, tokenizer)
    assert encoder.encode(pa.array([text]))[0].tolist() == whole
    assert slow == ["ºµ"]


def test_a_word_is_looked_up_once_however_it_is_written():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts, ids = [], encoder.ids
    encoder.ids = lambda words: parts.extend(words) or ids(words)
    text = "élan Élan, the THE. The, the!! ÉLAN."
    assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(parts) == ["", "!!", ",", ".", "the", "élan"]


def test_frequent_words_stay_known_when_the_bound_is_reached(monkeypatch):
    monkeypatch.setattr(token_files, "_CACHE_WORDS", 4)
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(pa.array(["one two three four"]))
    encoded, plain = [], encoder._plain
    encoder._plain = lambda words: encoded.extend(words) or plain(words)
    text = "two five three"
    assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoded == ["five"] and sorted(encoder.known) == ["", "five", "three", "two"]

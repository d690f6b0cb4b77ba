"""Tokenizing a task's texts with a ``tokenizers`` file, each distinct word only once."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casemart.llm.words import TokenizedTexts, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHED_WORDS = 500_000
_WORDS_PER_PHRASE = 100
_TEXTS_PER_CALL = 100

# The Latin letters that stay letters when lower-cased, which the dotted capital I does not.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+$"
_PUNCTUATED_WORD_PATTERN = f"^([{_LETTERS}]+)([!-&(-/:;?]+)$"

_PROBE_TEXT = " It's  two Words,\tone caf\u00e9!!\n12 e-mails (a.b) x?\r\n"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    Tasks are sent this text, so only the submitting machine needs the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops white space and marks the ends of words gives a word the same ids
    wherever it stands. Those are then looked up, which is several times faster. Any other
    tokenizer is handed the whole texts. With ``literal_specials``, the spelling of a special token
    in a text is ordinary text.
    """

    def __init__(self, tokenizer_json: str, *, literal_specials: bool = False):
        # A task has been given one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ids = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(ids.values()) + 1, bool)
        self._ends_word[
            [ids[token] for token in ids if suffix and token.endswith(suffix)]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        self.goes_by_word = bool(suffix) and self._encode_by_word(
            probe
        ) == self._encode_each(probe)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """The ids of each text, as consecutive :data:`TOKEN_ID` values."""
        return (
            self._encode_by_word(texts)
            if self.goes_by_word
            else self._encode_each(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        words = split_words(texts.cast(pa.string()), pc.ascii_split_whitespace)
        marks_apart = pc.replace_substring_regex(
            words.vocabulary, _PUNCTUATED_WORD_PATTERN, r"\1 \2"
        )
        parts = split_words(marks_apart, pc.ascii_split_whitespace)
        return _concat_word_ids(
            words, _concat_word_ids(parts, self._look_up(parts.vocabulary))
        )

    def _look_up(self, words: pa.Array) -> pa.BinaryArray:
        if len(self._known) > _CACHED_WORDS:
            # The words that came first are the most common ones.
            common = slice(_CACHED_WORDS // 2)
            self._known, self._known_ids = self._known[common], self._known_ids[common]
        places = pc.index_in(words, self._known)
        unknown = words.filter(places.is_null())
        is_plain = pc.match_substring_regex(unknown, _PLAIN_WORD_PATTERN)
        plain = unknown.filter(is_plain)
        others = unknown.filter(pc.invert(is_plain))

        new = pa.concat_arrays([plain, others])
        places = pc.coalesce(places, pc.add(pc.index_in(words, new), len(self._known)))
        self._known = pa.concat_arrays([self._known, new])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_plain(plain), self._encode_each(others)]
        )
        return self._known_ids.take(places)

    def _encode_plain(self, words: pa.Array) -> pa.BinaryArray:
        """Each of these words has one token that ends a word, so they can be encoded as phrases."""
        starts = [*range(0, len(words), _WORDS_PER_PHRASE), len(words)]
        phrases = pc.binary_join(pa.ListArray.from_arrays(starts, words), " ")
        encoded = b"".join(self._encode_each(phrases).to_pylist())
        ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(encoded, TOKEN_ID_DTYPE)]) + 1
        )
        offsets = np.append(0, ends * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            some = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            ids += [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        return pa.array(ids, pa.binary())


def _concat_word_ids(
    words: TokenizedTexts, ids_by_word: pa.BinaryArray
) -> pa.BinaryArray:
    lists = pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), ids_by_word.take(words.codes)
    )
    return pc.binary_join(lists, b"")

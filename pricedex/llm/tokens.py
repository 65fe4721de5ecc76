"""Token ids of whole texts, encoded word by word.

A tokenizer that drops white space never forms a token across it, so a text's ids are its words'
ids in a row. Most words recur, so each Python worker keeps the ids of the words it has met and calls the
tokenizer for new ones only.
"""

from __future__ import annotations

from tokenizers import Tokenizer

#: Words remembered per Python worker; the memory is emptied when it is full.
KNOWN_WORDS = 1_000_000

_MARKS = b".,;:!?*#$%&()[]{}\"-_/"


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves,
    the others for 256, 257, ... in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokens(dict):
    """word (UTF-8 bytes without ASCII white space) -> its ids as little-endian unsigned 32-bit integers.

    A new word is taken apart as the tokenizer's own split does: letters, then a tail of marks. Words
    of plain Latin letters go straight to the merge model; all others take the tokenizer's whole path.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        self._shown = _byte_characters()

    def _merged(self, low: bytes) -> bytes:
        """Ids of a word of lower-case letters."""
        found = self.get(low)
        if found is None:
            shown = low.decode() if low.isascii() else "".join(map(self._shown.__getitem__, low))
            found = self[low] = b"".join([t.id.to_bytes(4, "little") for t in self._merge(shown)])
        return found

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        letters = word.rstrip(_MARKS)
        if letters.isalpha():
            found = self._merged(letters.lower())
        else:
            # Below U+0180 (and without the dotted capital I) lower case is one letter for one, already composed.
            text = letters.decode()
            plain = text.isalpha() and max(text) < "\u0180" and "\u0130" not in text
            found = self._merged(text.lower().encode()) if plain else None
        if found is None:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = b"".join([i.to_bytes(4, "little") for i in ids])
        elif len(letters) < len(word):
            found += self[word[len(letters):]]
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: bytes | None, end: bytes = b"") -> bytes:
        """Ids of ``text`` (UTF-8; null: empty), followed by ``end``."""
        return b"".join(map(self.__getitem__, (text or b"").split())) + end


_of_worker: dict[str, WordTokens] = {}


def word_tokens(tokenizer_json: str) -> WordTokens:
    """The worker's own memory of words, kept from task to task."""
    if tokenizer_json not in _of_worker:
        _of_worker.clear()
        _of_worker[tokenizer_json] = WordTokens(tokenizer_json)
    return _of_worker[tokenizer_json]


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, tried on a sample of words that must come out as from a whole text."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    sample = "One  word,\n then (another) caf\u00e9... it's 25% <b>"
    whole = Tokenizer.from_str(text).encode(sample, add_special_tokens=False).ids
    if WordTokens(text).encode(sample.encode()) != b"".join(i.to_bytes(4, "little") for i in whole):
        raise ValueError(f"{path}: this tokenizer is not lower-casing with word ends, so words can't be encoded one by one")
    return text

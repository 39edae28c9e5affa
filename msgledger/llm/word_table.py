"""Token ids of texts by way of distinct words.

A text is a sequence of words, and a corpus repeats most of its words many times. Each distinct
word is encoded once, and the ids are joined back to the word's positions. Words are cut only
where no token can cross, so the ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Characters of distinct words in a worker's newer half of the table before the older half goes.
TABLE_CHARS = 3_500_000


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, read where the job starts so that workers need no local copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _WordTable(dict):
    """Word to (ids, pieces); the pieces come from a join of the ids with the vocabulary.

    Two generations bound its memory: a full table becomes the older half, and words still in use
    move back from there without being encoded again.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.piece_of = {i: piece for piece, i in vocabulary.items()}
        self.older: dict = {}
        self.chars = 0

    def learn(self, words: set[str]) -> None:
        if self.chars > TABLE_CHARS:
            self.older = dict(self)
            self.clear()
            self.chars = 0
        missing = words - self.keys()
        self.chars += sum(map(len, missing))
        known = missing & self.older.keys()
        self.update({word: self.older[word] for word in known})
        new = list(missing - known)
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = encoding.ids
            self[word] = array("I", ids).tobytes(), " ".join([self.piece_of[i] for i in ids])


@lru_cache(maxsize=1)
def _table(tokenizer_json: str) -> _WordTable:
    return _WordTable(tokenizer_json)


def encode_and_decode(tokenizer_json: str, texts: list[str]) -> list[tuple[bytes, str]]:
    """(ids, decoded text) of each text, for tokenizers that drop white space and have no decoder.

    Such a tokenizer's decoded text is its pieces joined by one space.
    """
    table = _table(tokenizer_json)
    split = [text.replace("\n", " ").split(" ") for text in texts]
    table.learn(set().union(*split))
    out = []
    for words in split:
        entries = [entry for entry in map(table.__getitem__, words) if entry[1]]
        out.append((b"".join([ids for ids, _ in entries]), " ".join([piece for _, piece in entries])))
    return out

"""Token ids of many texts, encoding each distinct word once.

Byte-pair tokenizers split a text before they merge anything, and always split where a single
space follows a word. So the ids of a text are those of its space-separated pieces, and most
pieces have been seen before. Texts for which this does not hold, such as ones with two white
spaces in a row, are encoded whole.
"""

from __future__ import annotations

import os
import re
import threading
import time
from array import array
from collections.abc import Iterable, Sequence

from tokenizers import Tokenizer

#: Letters followed by signs that never join them in a token: commas, full stops and the like, but no apostrophe.
_WORD_AND_SIGNS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]+)")
#: Texts that may part words in one call: one that is a single token, and never part of another, will do.
_PARTINGS = ("\n", " 0 ")
#: Words that are encoded as one text.
_TOGETHER = 64
_readers: dict[str, _Pieces] = {}
#: Seconds without use after which a worker forgets its pieces, as its next tasks may need the memory.
#: Tasks pause between encodings while they pack or compress, so this is well above such a pause.
_IDLE_S = 30


class _Pieces:
    """Ids of pieces as little-endian 32-bit numbers; lives as long as the Python worker."""

    def __init__(self, definition: str, most: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._most = most
        self._parting, self._mark = next(
            ((text, ids) for text, ids in zip(_PARTINGS, self.encode(_PARTINGS), strict=True) if len(ids) == 4), ("", b"")
        )
        self.used = time.monotonic()
        threading.Thread(target=self._expire, daemon=True).start()
        self.first: dict[str, bytes | None] = {}
        self.after_space: dict[str, bytes | None] = {}

    def _expire(self) -> None:
        while (left := self.used + _IDLE_S - time.monotonic()) > 0:
            time.sleep(left)
        for definition in [name for name, reader in _readers.items() if reader is self]:
            del _readers[definition]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def encode_words(self, words: Sequence[str], before: str) -> list[bytes]:
        """Ids of ``before + word`` for words of letters alone; many share a text, as each text has its own cost."""
        if not self._mark:
            return self.encode([before + word for word in words])
        groups = [words[at : at + _TOGETHER] for at in range(0, len(words), _TOGETHER)]
        parting, mark, found = self._parting + before, int.from_bytes(self._mark, "little"), []
        texts = [before + parting.join(group) for group in groups]
        for group, one in zip(groups, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = array("I", one.ids)
            if ids.count(mark) != len(group) - 1:
                found += self.encode([before + word for word in group])
                continue
            data, start = ids.tobytes(), 0
            for _ in group[1:]:
                end = ids.index(mark, start)
                found.append(data[4 * start : 4 * end])
                start = end + 1
            found.append(data[4 * start :])
        return found

    def learn(self, pieces: set[str], known: dict[str, bytes | None], before: str) -> None:
        """Add pieces to ``known``, which holds the ids of ``before + piece``; None if it cannot stand alone."""
        new = pieces.difference(known)
        if len(known) + len(new) > self._most:
            known.clear()
            new = pieces
        words, others, signed = [piece for piece in new if piece.isalpha()], [], []
        for piece in new.difference(words):
            if piece[-1:].isspace() or before and (not piece or piece[0].isspace()):
                known[piece] = None
            elif match := _WORD_AND_SIGNS.fullmatch(piece):
                signed.append((piece, *match.groups()))
            else:
                others.append(piece)
        words += {word for _, word, _ in signed}.difference(known, words)
        known.update(zip(words, self.encode_words(words, before), strict=True))
        known.update(zip(others, self.encode([before + piece for piece in others]), strict=True))
        signs = {sign for _, _, sign in signed}
        of_sign = dict(zip(signs, self.encode(signs), strict=True))
        known.update((piece, known[word] + of_sign[sign]) for piece, word, sign in signed)


class TextEncoder:
    """Encodes texts with a tokenizer definition (JSON), read once from ``path`` where the job starts.

    At most ``most_pieces`` pieces are remembered in each Python worker.
    """

    def __init__(self, path: str, most_pieces: int = 800_000):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        self._most = most_pieces

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers, without special tokens."""
        reader = _readers.get(self._definition)
        if reader is None:
            reader = _readers[self._definition] = _Pieces(self._definition, self._most)
        reader.used = time.monotonic()
        split = [text.split(" ") for text in texts]
        reader.learn({pieces[0] for pieces in split}, reader.first, "")
        reader.learn(set().union(*split), reader.after_space, " ")
        after, ids = reader.after_space.__getitem__, []
        for text, pieces in zip(texts, split, strict=True):
            parts = list(map(after, pieces))
            parts[0] = reader.first[pieces[0]]
            try:
                ids.append(b"".join(parts))
            except TypeError:  # a piece that cannot stand alone has no ids
                ids.append(reader.encode([text])[0])
        reader.used = time.monotonic()
        return ids

    def vocabulary(self) -> dict[str, int]:
        """Id of each token, as the definition spells it."""
        return Tokenizer.from_str(self._definition).get_vocab()

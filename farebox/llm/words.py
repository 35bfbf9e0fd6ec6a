"""Tables of encoded words, kept by Python workers.

A byte-level tokenizer with the usual split pattern never joins text across a single space that has
a visible character on both sides: the space always starts the next piece.  A text is therefore cut
at its spaces and each distinct word is encoded once per worker.  Where white space stands next to
a space the cut isn't safe, and the text is encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import filterfalse
from typing import Any

# Words a worker remembers, and the longest of them; about 200 bytes each.
WORDS_KEPT = 1_000_000
LONGEST_KEPT = 64


def cut(text: str) -> list[str]:
    """Keys of the words of ``text``.  The first word has no space before it; its key ends with one."""
    words = text.split(" ")
    words[0] += " "
    return words


def spelled(key: str) -> str:
    """The text a key stands for, with its leading space."""
    return key[:-1] if key.endswith(" ") else " " + key


def is_safe(key: str) -> bool:
    """False for a key that is empty or touches further white space."""
    if key.endswith(" "):
        return not key[:-1][-1:].isspace()
    return bool(key) and not key[0].isspace() and not key[-1].isspace()


def word_values(texts: list[str], known: dict[str, Any], encode: Callable[[list[str]], list[Any]],
                whole: tuple[str, ...] = ()) -> list[list[Any] | None]:
    """Per text the values of its words in order, or None where the text must be encoded whole.

    ``encode`` gives the values of new words, called once for the batch.  ``whole`` lists strings
    whose presence also asks for the whole text, such as a tokenizer's special tokens.
    """
    if len(known) > WORDS_KEPT:
        known.clear()
    cuts = [None if any(s in text for s in whole) else cut(text) for text in texts]
    new: set[str] = set()
    for words in cuts:
        if words is not None:
            new.update(filterfalse(known.__contains__, words))
    safe = [w for w in new if is_safe(w)]
    fresh = dict.fromkeys(new)
    fresh.update(zip(safe, encode([spelled(w) for w in safe]), strict=True))
    long = {w: fresh[w] for w in new if len(w) > LONGEST_KEPT}
    known.update(fresh)
    out: list[list[Any] | None] = []
    for words in cuts:
        values = None if words is None else list(map(known.__getitem__, words))
        out.append(None if values is None or None in values else values)
    for w in long:
        del known[w]
    return out

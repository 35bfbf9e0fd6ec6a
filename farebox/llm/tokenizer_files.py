"""Encoding with public tokenizer files through their own libraries.

The driver reads the file and ships its bytes, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of encoded pieces that a worker remembers, about 40 a piece.
KEPT_BYTES = 40_000_000
# Words that share one call of the library.
WORDS_A_CALL = 50_000

_LETTERS = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
# White space beyond ASCII as three bytes, the shorter ones filled up with a zero.
_WIDE_SPACES = [int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in map(chr, range(0x80, 0x3001)) if c.isspace()]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 bytes may be cut so that a byte-level tokenizer gives the same ids for the parts.

    Its usual split pattern ends a run of letters before any other character, and lets a space that
    precedes a visible character start the next piece.
    """
    cuts, letters = np.zeros(len(data), bool), _LETTERS[data]
    cuts[1:] = letters[:-1] & ~letters[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    after = data[spaces + 1]
    visible = after > 0x20
    wide = np.flatnonzero(after >= 0x80)
    first, last = spaces[wide] + 1, len(data) - 1
    third = np.where(data[first] < 0xE0, 0, data[np.minimum(first + 2, last)])
    visible[wide] = ~np.isin(data[first].astype(np.int32) << 16 | data[first + 1].astype(np.int32) << 8 | third, _WIDE_SPACES)
    cuts[spaces[visible]] = True
    return cuts


def is_spaced_word(piece: str) -> bool:
    """Whether the piece is a space and then visible text without another space."""
    return piece[0] == " " and not piece[1:2].isspace() and len(piece) > 1 and piece.find(" ", 1) < 0


def joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The parts in one array, and their lengths."""
    return np.concatenate([np.empty(0, "<u4"), *parts]), np.array([len(p) for p in parts], np.int64)


class LibraryTokenizer:
    """A ``tokenizers`` JSON file.  Ids equal ``encode(text, add_special_tokens=False)`` for whole texts."""

    def __init__(self, data: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(data)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(data)
        self.added = tuple(t["content"] for t in spec.get("added_tokens") or ())
        before = spec.get("pre_tokenizer") or {}
        #: Added tokens that take no white space from the text beside them.
        self.marks = [t["content"] for t in spec.get("added_tokens") or ()
                      if not (t.get("lstrip") or t.get("rstrip") or t.get("single_word"))]
        #: Whether words can be encoded one by one (see ``words`` and ``safe_cuts``).
        self.by_word = (not spec.get("normalizer") and before.get("type") == "ByteLevel"
                        and before.get("use_regex", True) and not before.get("add_prefix_space"))
        self.forget()

    def forget(self) -> None:
        """Empty the table of encoded pieces."""
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def fence(self) -> tuple[str, int] | None:
        """An added token that separates pieces inside one call, with its id."""
        return next(((s, self.library.token_to_id(s)) for s in self.marks if s), None)

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of pieces that hold no added token.  They share one call, fenced by an added token."""
        if not pieces:
            return []
        if self.fence is None:
            return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(pieces, add_special_tokens=False)]
        text, mark = self.fence
        ids = np.array(self.library.encode_batch_fast([text.join(pieces) + text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == mark)
        return [ids[a:b] for a, b in zip(np.r_[0, ends[:-1] + 1], ends, strict=True)]

    @cached_property
    def opens_word(self) -> np.ndarray:
        """Per id whether its token starts with a space, which byte-level vocabularies write as U+0120."""
        vocabulary = self.library.get_vocab()
        opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        opens[[i for token, i in vocabulary.items() if token[:1] == "\u0120"]] = True
        return opens

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of spaced words, and how many each has.  They share one call; their spaces tell them apart."""
        ids = np.array(self.library.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(self.opens_word[ids])
        return (ids, np.diff(starts, append=len(ids))) if len(starts) == len(words) else joined(self.encode_pieces(words))

    def places(self, pieces: pa.StringArray) -> np.ndarray:
        """Where distinct pieces stand in the table of encoded ones, after adding those that are new."""
        if self.known.nbytes + self.known_ids.nbytes > KEPT_BYTES:
            self.forget()
        found = pc.index_in(pieces, value_set=self.known)
        new = np.flatnonzero(found.is_null())
        spaced = np.array([is_spaced_word(p) for p in pieces.take(new).to_pylist()], bool)
        new, n_words = np.concatenate([new[spaced], new[~spaced]]), int(spaced.sum())
        added = pieces.take(new)
        texts = added.to_pylist()
        encoded = [self.encode_words(texts[k:min(k + WORDS_A_CALL, n_words)]) for k in range(0, n_words, WORDS_A_CALL)]
        encoded.append(joined(self.encode_pieces(texts[n_words:])))
        ids, lengths = (np.concatenate(parts) for parts in zip(*encoded, strict=True))
        places = found.fill_null(0).to_numpy().copy()
        places[new] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, added])
        self.known_ids = pa.concat_arrays([self.known_ids, pa.LargeListArray.from_arrays(np.append(0, np.cumsum(lengths)), ids)])
        return places

    def encode_cut(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without added tokens: each distinct piece is encoded once and then looked up."""
        encoded = [t.encode() for t in texts]
        data, starts = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        cuts = np.append(safe_cuts(np.frombuffer(data, np.uint8)), True)
        cuts[starts] = True
        at = np.flatnonzero(cuts)
        pieces = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        places = self.places(pieces.dictionary)
        rows = self.known_ids.take(pa.array(places[pieces.indices]))
        ids, ends = rows.flatten().to_numpy(), rows.offsets.to_numpy()[np.searchsorted(at, starts)]
        return [ids[a:b].tobytes() for a, b in pairwise(ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        whole = [not self.by_word or any(s in t for s in self.added) for t in texts]
        found = self.encode_cut(["" if w else t for t, w in zip(texts, whole, strict=True)])
        return [self.encode_whole(t) if w else ids for t, w, ids in zip(texts, whole, found, strict=True)]

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

"""Encoding batches of texts with a given tokenizer, piece by piece.

No token of the usual tokenizers reaches from a word into the white space, full stop or comma after
it. Texts are cut at those boundaries, so the tokenizer never holds a long text at once, and a
piece that comes again isn't encoded again. The ids are those of the whole text.
"""

import os
import re
from array import array
from itertools import product

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from couponworks.llm.batches import lengths_to_offsets, pack, unpack

# A worker remembers this many pieces of up to this many bytes, in about 80 MB.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PIECE_BYTES = 48
_PIECES_PER_CALL = 2048

# The characters before which texts may be cut, from the finest choice to none.
_BOUNDARIES = (b" \n.,", b" \n", b" ", b"")

# Awkward neighbours for a boundary, on which a way of cutting is tried before it is used.
_PROBE_WORDS = ("a", "It's", "12", "end.", "(x)", "é", "中文", "'s", " ", "▁", "")
_PROBE_SEPARATORS = (" ", "  ", "\n", "\n\n", " \n ", "\r\n", " \t", ".", ", ")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in a folder of tokenizers, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A ``tokenizers`` file (``.json``) or a ``sentencepiece`` model, to be broadcast to tasks.

    It adds no special tokens, and neither truncates nor pads. If the tokenizer turns out to have
    tokens that span the boundaries, texts are encoded whole.
    """

    def __init__(self, path: str):
        self._library = (
            _TokenizersBackend(path)
            if path.endswith(".json")
            else _SentencePieceBackend(path)
        )
        self._remembered: dict[bytes, bytes] = {}
        tokens = self._library.tokens()
        self.vocabulary_size = len(tokens)
        spanning = [
            token for token in tokens if re.search(r"\S[ \n]|[A-Za-z][.,]", token)
        ]
        probes = [
            "".join(parts)
            for parts in product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS)
        ]
        probes += [
            f"a {token} b\n{token}\nc" for token in spanning + self._library.specials()
        ]
        expected = self._whole([probe.encode() for probe in probes])
        # Some tokenizers mark the start of a text, so later pieces are encoded behind a lead.
        for self.boundaries, self._lead in product(_BOUNDARIES, (b"", b"a")):
            agrees = pack(*self.encode(pa.array(probes))).to_pylist() == expected
            self._remembered.clear()
            if agrees:
                break

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each text."""
        encoded, codes, firsts = self._encode_pieces(texts)
        return np.diff(lengths_to_offsets(unpack(encoded, np.uint32)[1][codes])[firsts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and their number in each text."""
        encoded, codes, firsts = self._encode_pieces(texts)
        ids, lengths = unpack(encoded.take(codes), np.uint32)
        return ids, np.diff(lengths_to_offsets(lengths)[firsts])

    def _encode_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Runs of ids, which of them each piece has, and the pieces at which texts start."""
        pieces, firsts = split_at_boundaries(texts, self.boundaries)
        later = np.ones(len(pieces), bool)
        later[firsts[:-1]] = False
        coded = pieces.filter(later).dictionary_encode()
        encoded = self._whole(pieces.filter(~later).to_pylist())
        encoded += self._continuations(
            coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        codes = np.empty(len(pieces), np.int64)
        codes[~later] = np.arange(len(texts))
        codes[later] = coded.indices.to_numpy() + len(texts)
        return pa.array(encoded, pa.large_binary()), codes, firsts

    def _continuations(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._remembered) > _MAX_CACHE_ENTRIES:
            # Frequent pieces turn up early, so it is the newer half that goes.
            while len(self._remembered) > _MAX_CACHE_ENTRIES // 2:
                self._remembered.popitem()
        encoded = list(map(self._remembered.get, pieces))
        new = [place for place, ids in enumerate(encoded) if ids is None]
        lead, *led = self._whole(
            [self._lead, *(self._lead + pieces[place] for place in new)]
        )
        for place, ids in zip(new, led):
            encoded[place] = ids[len(lead) :]
            if len(pieces[place]) <= _MAX_CACHED_PIECE_BYTES:
                self._remembered[pieces[place]] = encoded[place]
        return encoded

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            array("I", ids).tobytes()
            for start in range(0, len(decoded), _PIECES_PER_CALL)
            for ids in self._library.encode(decoded[start : start + _PIECES_PER_CALL])
        ]


def split_at_boundaries(
    texts: pa.Array, boundaries: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Cut before the ``boundaries``: white space after a visible character, a mark after a letter.

    Returns the pieces, at least one for each text, and the offsets of the texts among them.
    """
    data, lengths = unpack(texts, np.uint8)
    starts = lengths_to_offsets(lengths)
    is_cut = np.zeros(len(data) + 1, bool)
    lowered = data[:-1] | 0x20
    after_visible = data[:-1] > ord(" ")
    after_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    for boundary in boundaries:
        allowed = after_visible if chr(boundary).isspace() else after_letter
        is_cut[1:-1] |= (data[1:] == boundary) & allowed
    is_cut[starts] = False
    cuts = np.flatnonzero(is_cut)
    # White space beyond ASCII, and the mark that sentencepiece takes for a space, are two bytes
    # that start with C2 or three that start with E1 to E3.
    two_back = data.take(cuts - 2, mode="clip")
    three_back = data.take(cuts - 3, mode="clip")
    cuts = cuts[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]
    places = np.searchsorted(cuts, starts)
    return pack(data, np.diff(np.insert(cuts, places, starts))), places + np.arange(
        len(starts)
    )


class _TokenizersBackend:
    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def tokens(self) -> list[str]:
        size = max(self._tokenizer.get_vocab().values()) + 1
        return [self._tokenizer.decode([number]) for number in range(size)]

    def specials(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _SentencePieceBackend:
    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)

    def tokens(self) -> list[str]:
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        return [piece.replace("▁", " ") for piece in pieces]

    def specials(self) -> list[str]:
        return []

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

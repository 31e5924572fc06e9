"""Encode texts as token ids using a pretrained vocabulary file."""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
import tokenizers

from claimscope.llm.arrays import (
    group_sums,
    group_offsets,
    concat_ranges,
    slice_by_weight,
)
from claimscope.llm.batches import BATCH_BYTES
from claimscope.llm.words import byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# GPT-2-style pre-tokenization pattern, applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

# Maps texts to their concatenated token ids and per-text token counts.
Encoder = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]

# Longer pieces are split with `regex`, as a very long run of spaces overflows tiktoken's splitter.
_LONG_PIECE_THRESHOLD = 100_000
# Unicode has no whitespace above U+3000.
_WHITESPACE_END_BYTES = byte_class(
    chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()
)


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary file contents, serialized with tasks so executors need no local copy."""

    kind: str
    content: bytes
    end_id: int
    size: int

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a `.tiktoken`, `tokenizers` `.json` or SentencePiece `.model` file.

        Defaults to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory. A tiktoken rank file has
        no EOS token, so the id after its highest rank is used.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is too large for a vocabulary")
        content = file.read_bytes()
        if file.suffix == ".tiktoken":
            end_id = max(_parse_ranks(content).values()) + 1
            size = end_id + 1
        elif file.suffix == ".json":
            model = tokenizers.Tokenizer.from_buffer(content)
            end_id = model.token_to_id(END_OF_TEXT)
            size = model.get_vocab_size()
        elif file.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            end_id, size = model.eos_id(), model.vocab_size()
        else:
            raise ValueError(f"{file} is not a .tiktoken, .json or .model file")
        if end_id is None or end_id < 0:
            raise ValueError(f"{file} has no end token")
        return cls(file.suffix, content, end_id, size)

    @property
    def dtype(self) -> np.dtype:
        """The little-endian dtype used to store token ids."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encoder(self) -> Encoder:
        """Build the tokenizer. Special-token strings in the input are encoded as ordinary text."""
        if self.kind == ".tiktoken":
            return _BytePairEncoder(_parse_ranks(self.content), self.dtype)
        if self.kind == ".json":
            model = tokenizers.Tokenizer.from_buffer(self.content)
            model.encode_special_tokens = True
            model.no_truncation()
            model.no_padding()
            return self._one_by_one(
                lambda text: model.encode(text, add_special_tokens=False).ids
            )
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        return self._one_by_one(model.encode)

    def _one_by_one(self, encode: Callable[[str], list[int]]) -> Encoder:
        def encode_texts(texts):
            ids = [
                np.array(encode(text.decode(errors="replace")), self.dtype)
                for text in texts
            ]
            return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

        return encode_texts


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    fields = content.split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


class _BytePairEncoder:
    """A byte-level BPE encoder that matches tiktoken but encodes each distinct word once per batch.

    `SPLIT_PATTERN` always splits before a space that follows a non-whitespace character, so texts
    can be split at those boundaries and their distinct pieces concatenated for encoding.
    """

    def __init__(self, ranks: dict[bytes, int], dtype: np.dtype):
        self.dtype = dtype
        self.model = cache(
            partial(tiktoken.Encoding, "", mergeable_ranks=ranks, special_tokens={})
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def __call__(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        batch_slices = slice_by_weight([len(text) for text in texts], BATCH_BYTES)
        chunks, bounds = zip(
            *(_pretokenize(texts[batch_slice]) for batch_slice in batch_slices)
        )
        chunks = pa.chunked_array(chunks).dictionary_encode().chunks
        ids, starts, sizes = self._encode_pieces(chunks[-1].dictionary)
        tokens, token_counts = [], []
        for chunk, text_bounds in zip(chunks, bounds, strict=True):
            piece_indices = chunk.indices.to_numpy()
            tokens.append(
                ids.take(
                    concat_ranges(starts.take(piece_indices), sizes.take(piece_indices))
                )
            )
            token_counts.append(group_sums(sizes.take(piece_indices), text_bounds))
        return np.concatenate(tokens), np.concatenate(token_counts)

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each piece's start offset and token count."""
        lengths = pc.binary_length(pieces).to_numpy()
        data = pieces.buffers()[2].to_pybytes() + b"\n"
        bounds = group_offsets(lengths)
        can_concat = np.frombuffer(data, np.uint8)[bounds[:-1]] == ord(" ")
        can_concat &= lengths < _LONG_PIECE_THRESHOLD
        can_concat &= ~np.frombuffer(data.translate(_WHITESPACE_END_BYTES), bool)[
            bounds[1:] - 1
        ]
        concatenated = np.frombuffer(data, np.uint8, bounds[-1])[
            np.repeat(can_concat, lengths)
        ].tobytes()
        batched_ids = self.model(pat_str=SPLIT_PATTERN).encode_to_numpy(
            concatenated.decode()
        )
        unbatched_ids = map(self._encode_alone, pieces.filter(~can_concat).to_pylist())
        ids = np.concatenate([batched_ids, *unbatched_ids])

        encode_order = np.argsort(~can_concat, kind="stable")
        token_offsets = np.searchsorted(
            group_offsets(self.token_bytes[ids]), group_offsets(lengths[encode_order])
        )
        starts, sizes = np.empty((2, len(pieces)), np.int64)
        starts[encode_order], sizes[encode_order] = token_offsets[:-1], np.diff(
            token_offsets
        )
        return ids.astype(self.dtype), starts, sizes

    def _encode_alone(self, piece: bytes) -> np.ndarray:
        if len(piece) < _LONG_PIECE_THRESHOLD:
            return self.model(pat_str=SPLIT_PATTERN).encode_to_numpy(piece.decode())
        merge = self.model(pat_str="(?s).+").encode_to_numpy
        return np.concatenate(
            list(map(merge, regex.findall(SPLIT_PATTERN, piece.decode())))
        )


def _pretokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the texts' pieces, with a trailing empty piece, and their `group_offsets` by text."""
    texts = [
        text if text.isascii() else text.decode(errors="replace").encode()
        for text in texts
    ]
    data = b"".join(texts)
    text_bounds = group_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = np.frombuffer(data, np.uint8)[1:] == ord(" ")
    is_boundary[1:] &= ~np.frombuffer(data.translate(_WHITESPACE_END_BYTES), bool)
    is_boundary[text_bounds] = True
    piece_offsets = np.append(np.flatnonzero(is_boundary), len(data))
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pieces, np.searchsorted(piece_offsets, text_bounds)

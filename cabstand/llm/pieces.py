"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

A text starts as single characters. A priority queue holds every adjacent pair that can merge into
a piece, ordered by highest score and then leftmost position. Each dequeued candidate is skipped
if a hash of the seed, the document, its position and its piece falls below the dropout rate
(Provilkov et al. 2020). No random state is kept, so a retried task produces the same ids.
"""

import heapq
import os
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabstand.llm.arrays import lengths_to_offsets, mix64
from cabstand.llm.batches import list_array, with_arrow_columns

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_REPLACEMENT = "\ufffd".encode()
_UTF8_WIDTH_LIMITS = (0x80, 0x800, 0x10000)

# Sentinel piece ids: an out-of-vocabulary character, and a position with no symbol.
_UNKNOWN, _EMPTY = -1, -2
_ID_BITS = 24

# Runs up to _SHORT_RUN long use the vectorised merge, where a queue entry packs rank and offset.
_OFFSET_BITS = 6
_SHORT_RUN = 2**_OFFSET_BITS - 2
_NO_RANK = 2**_ID_BITS
_NO_ENTRY = _NO_RANK << _OFFSET_BITS


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trips`` (whether the ids decode to the text).

    The model defaults to ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory. With a dropout
    of 0 the ids match SentencePiece's, except that a literal U+2581 uses byte fallback, as it would
    otherwise decode to a space. Use a new seed for each training epoch.

    An empty text has no pieces and a null text has null ``piece_ids``; both round-trip. Rows with
    the same ``doc_id`` (including null) and text get the same ids. Texts are never truncated.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model = load_model(model_path)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> tuple:
        originals = texts.to_pylist()
        ids = model.encode(originals, keys.to_numpy().view(np.uint64), dropout)
        ids = pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids
        round_trips = [
            a == b for a, b in zip(originals, model.decode(ids), strict=True)
        ]
        return ids, pc.list_value_length(ids), round_trips

    output_schema = "piece_ids array<int>, n_pieces int, round_trips boolean"
    key = F.xxhash64(F.lit(seed), "doc_id")
    return with_arrow_columns(
        docs, encode_batch, output_schema, F.make_valid_utf8("text"), key
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``piece_ids`` into ``text``, which is null where ``piece_ids`` is null.

    Control ids are skipped. Null or unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    model = load_model(model_path)
    ids = F.col("piece_ids").cast("array<int>")
    return with_arrow_columns(
        df, lambda id_lists: [model.decode(id_lists)], "text string", ids
    )


def load_model(path: str | None = None) -> "PieceModel":
    """Load a BPE model, requiring byte fallback and no normalisation so that it is lossless."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=path)
    piece_bytes, mergeable_ids, byte_ids = [], {}, {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:-1]))
            byte_ids[piece_bytes[-1][0]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            piece_bytes.append(b"" if processor.is_control(piece_id) else _REPLACEMENT)
        else:
            piece_bytes.append(piece.encode())
            mergeable_ids[piece] = piece_id

    probe = " A  ﬁ\t "
    if (
        len(byte_ids) < 256
        or processor.normalize(probe).replace(_SPACE_MARK, " ") != f" {probe}"
    ):
        raise ValueError(
            f"{path} needs byte fallback, a dummy prefix and no normalisation"
        )
    scores = [processor.get_score(piece_id) for piece_id in range(len(piece_bytes))]
    return PieceModel(
        piece_bytes, mergeable_ids, [byte_ids[byte] for byte in range(256)], scores
    )


def is_merge_dropped(
    position_key: np.ndarray | int, piece_id: np.ndarray | int, dropout: float
) -> np.ndarray:
    """Decide by hash whether to drop a merge. ``position_key`` encodes document and position."""
    return mix64(position_key ^ piece_id) >> 32 < int(dropout * 2**32)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << _ID_BITS) + right


class PieceModel:
    """A BPE encoder and decoder backed by vocabulary and merge lookup tables."""

    def __init__(
        self,
        piece_bytes: list[bytes],
        ids: dict[str, int],
        byte_ids: list[int],
        scores: list[float],
    ) -> None:
        self.spellings = pa.array([*piece_bytes, _REPLACEMENT], pa.binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()

        characters = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(characters) + 2, _UNKNOWN, np.int32)
        self.character_ids[list(characters)] = list(characters.values())

        inner_pairs = {(ids[a], ids[b]) for piece in ids for a, b in pairwise(piece)}
        self.inner_pairs = pd.Index(_pack_pair(*np.array(sorted(inner_pairs)).T))

        self.merges = {
            (ids[piece[:split]], ids[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # Looking up a missing pair returns -1, so these arrays end with a "no merge" sentinel.
        self.merge_index = pd.Index(_pack_pair(*np.array(list(self.merges)).T))
        self.merge_pieces = np.array([*self.merges.values(), _EMPTY], np.int32)
        merge_ranks = [self.ranks[piece_id] for piece_id in self.merges.values()]
        self.merge_entries = (
            np.array([*merge_ranks, _NO_RANK], np.int32) << _OFFSET_BITS
        )

    def encode(
        self, texts: list[str | None], keys: np.ndarray, dropout: float
    ) -> pa.Array:
        """Encode each text as a list of piece ids.

        Two characters that are not adjacent in any piece can never merge. Texts are split at these
        boundaries into runs, mostly words, that are merged independently.
        """
        prefixed = [f" {text}" if text else "" for text in texts]
        lengths = np.array([len(text) for text in prefixed], np.int64)
        text_offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        symbols = self.character_ids.take(code_points, mode="clip")
        positions = np.arange(len(code_points)) - np.repeat(text_offsets[:-1], lengths)
        position_keys = np.repeat(keys, lengths) + (
            positions.view(np.uint64) << _ID_BITS
        )

        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self.inner_pairs.get_indexer(_pack_pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_lengths = np.diff(boundaries)
        for length in pd.unique(run_lengths[run_lengths > 1]):
            starts = boundaries[:-1][run_lengths == length]
            if length <= _SHORT_RUN:
                indices = starts + np.arange(length)[:, None]
                symbols[indices] = self._merge_side_by_side(
                    symbols[indices], position_keys[indices], dropout
                )
            else:
                for run in (slice(start, start + length) for start in starts):
                    symbols[run] = self._merge_one(
                        symbols[run], position_keys[run].tolist(), dropout
                    )

        is_unknown = symbols == _UNKNOWN
        id_counts = (symbols != _EMPTY).astype(np.int64)
        id_counts[is_unknown] += np.searchsorted(
            _UTF8_WIDTH_LIMITS, code_points[is_unknown], side="right"
        )
        ids = np.repeat(symbols, id_counts)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == _UNKNOWN] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return list_array(ids, np.diff(lengths_to_offsets(id_counts)[text_offsets]))

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each list of ids to text, removing the space prefix added during encoding."""
        replacement_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(replacement_id).to_numpy()
        piece_bytes = self.spellings.take(
            np.where((ids < 0) | (ids > replacement_id), replacement_id, ids)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(list_array(piece_bytes, lengths), b"").to_pylist()
        return [
            data.decode(errors="replace").removeprefix(" ") if is_valid else None
            for data, is_valid in zip(
                joined, id_lists.is_valid().to_pylist(), strict=True
            )
        ]

    def _merge_side_by_side(
        self, runs: np.ndarray, position_keys: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Merge equal-length runs, one per column, popping every queue's best entry at each step."""
        num_runs = runs.shape[1]
        position_keys = position_keys.ravel()
        symbols = np.full(runs.size + 2 * num_runs, _EMPTY, np.int32)
        symbols[num_runs:-num_runs] = runs.ravel()
        indices = np.arange(len(symbols))
        offsets = np.repeat(np.arange(len(runs) + 2, dtype=np.int32), num_runs)
        prev_index = indices - num_runs
        next_index = indices + num_runs
        queue = np.full_like(symbols, _NO_ENTRY)
        candidate_ids = np.empty_like(symbols)

        def enqueue_merges(left: np.ndarray, right: np.ndarray) -> None:
            merge_indices = self.merge_index.get_indexer(
                _pack_pair(symbols[left], symbols[right])
            )
            queue[left] = self.merge_entries[merge_indices] | offsets[left]
            candidate_ids[left] = self.merge_pieces[merge_indices]

        enqueue_merges(
            indices[num_runs : -2 * num_runs], indices[2 * num_runs : -num_runs]
        )
        while True:
            best_entries = queue.reshape(-1, num_runs).min(axis=0)
            active_runs = np.flatnonzero(best_entries < _NO_ENTRY)
            if not len(active_runs):
                return symbols[num_runs:-num_runs].reshape(runs.shape)
            left = (
                best_entries[active_runs] & (2**_OFFSET_BITS - 1)
            ) * num_runs + active_runs
            queue[left] = _NO_ENTRY
            is_dropped = is_merge_dropped(
                position_keys[left - num_runs],
                candidate_ids[left].astype(np.uint64),
                dropout,
            )
            left = left[~is_dropped]
            right = next_index[left]
            successor = next_index[right]
            symbols[left], symbols[right], queue[right] = (
                candidate_ids[left],
                _EMPTY,
                _NO_ENTRY,
            )
            next_index[left], prev_index[successor] = successor, left
            enqueue_merges(
                np.concatenate([prev_index[left], left]),
                np.concatenate([left, successor]),
            )

    def _merge_one(
        self, run: np.ndarray, position_keys: list[int], dropout: float
    ) -> list[int]:
        """Merge one run of any length using a heap. The result matches the vectorised merge."""
        symbols = [*run.tolist(), _EMPTY]
        prev_index = list(range(-1, len(run)))
        next_index = list(range(1, len(run) + 2))
        queue: list[tuple] = []

        def enqueue_merge(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if pair in self.merges:
                heapq.heappush(queue, (self.ranks[self.merges[pair]], left, pair))

        for left in range(len(run) - 1):
            enqueue_merge(left, left + 1)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right, piece_id = next_index[left], self.merges[pair]
            is_current = (symbols[left], symbols[right]) == pair
            if is_current and not is_merge_dropped(
                position_keys[left], piece_id, dropout
            ):
                symbols[left], symbols[right] = piece_id, _EMPTY
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                enqueue_merge(prev_index[left], left)
                enqueue_merge(left, next_index[left])
        return symbols[:-1]

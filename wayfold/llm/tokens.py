"""Encode and decode text with a SentencePiece BPE model using a prefix table.

Token ids match those of the sentencepiece library. The library is only used on the driver to load
the vocabulary; executors need neither the library nor the model file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from wayfold.llm.batches import chunk_by_size, to_list_array, map_texts, offsets
from wayfold.llm.documents import unique_column_name
from wayfold.llm.prefix_table import PrefixTable
from wayfold.llm.words import code_points

_SPACE = "▁"
_CHUNK_BYTES = 1 << 20

# Characters changed by SentencePiece's built-in normalisation rules, plus extra whitespace.
_NORMALISATION_PROBE = " Ａ  A\tﬁ é "

# Invalid UTF-8 bytes decode to these surrogates, each of which maps to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceModel:
    """A BPE model with byte fallback and no normalisation; other models raise `ValueError`."""

    def __init__(self, model_path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(processor.get_piece_size())
        pieces = processor.id_to_piece(list(ids))
        scores = processor.get_score(list(ids))
        byte_ids = [token for token in ids if processor.is_byte(token)]
        special_ids = [
            token
            for token in ids
            if processor.is_control(token) or processor.is_unknown(token)
        ]
        piece_to_id = {
            pieces[token]: token for token in sorted({*ids} - {*byte_ids, *special_ids})
        }

        self.prefix = processor.normalize("a").removesuffix("a")
        self.byte_ids = np.array(byte_ids, np.int32)
        char_to_id = {
            piece: token for piece, token in piece_to_id.items() if len(piece) == 1
        }
        if (
            len(byte_ids) != 256
            or processor.normalize(_NORMALISATION_PROBE)
            != self._marked(_NORMALISATION_PROBE)
            or not all(scores[token].is_integer() for token in piece_to_id.values())
            or not set("".join(piece_to_id)) <= set(char_to_id)
        ):
            raise ValueError(
                f"{model_path} is not a plain BPE model with byte fallback."
            )

        # The last entry is an out-of-vocabulary sentinel for all higher code points.
        self.symbols = np.full(ord(max(char_to_id)) + 2, -1, np.int32)
        self.symbols[code_points("".join(char_to_id))] = list(char_to_id.values())
        token_symbols = {
            token: tuple(map(char_to_id.get, piece))
            for piece, token in piece_to_id.items()
        }
        self.table = PrefixTable(
            token_symbols | {token: (token,) for token in byte_ids}, scores
        )

        token_bytes = {
            token: piece.replace(_SPACE, " ").encode()
            for piece, token in piece_to_id.items()
        }
        token_bytes |= {token: bytes([value]) for value, token in enumerate(byte_ids)}
        token_bytes |= {
            token: processor.decode([token]).encode() for token in special_ids
        }
        self.surfaces = pa.array([token_bytes[token] for token in ids], pa.binary())
        self.silent = {token for token in special_ids if not token_bytes[token]}
        self.spaced = {
            token for piece, token in piece_to_id.items() if piece[0] == self.prefix
        }

    def encode(self, texts: list[str]) -> pa.ListArray:
        symbols, text_offsets = self._spell(texts)
        # Split between symbols that are never adjacent in any token, since no merge can cross
        # that boundary. Deduplicate the resulting segments so each is encoded only once.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self.table.joinable(symbols[:-1], symbols[1:]) == 0
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(segment_offsets * symbols.itemsize),
            pa.py_buffer(symbols),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        )
        segments = segments.dictionary_encode()

        segment_lengths = (
            pc.binary_length(segments.dictionary).to_numpy() // symbols.itemsize
        )
        dictionary_symbols = np.frombuffer(
            segments.dictionary.buffers()[2], np.int32, segment_lengths.sum()
        )
        ids, id_offsets = self.table.encode(
            dictionary_symbols, offsets(segment_lengths)
        )
        encoded = to_list_array(id_offsets, ids).take(segments.indices)
        return to_list_array(
            encoded.offsets.to_numpy()[np.searchsorted(segment_offsets, text_offsets)],
            encoded.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        id_offsets = offsets(ids.value_lengths().to_numpy())
        bodies = pc.binary_join(
            to_list_array(id_offsets, self.surfaces.take(flat_ids)), b""
        ).to_pylist()
        texts = []
        for body, token_ids in zip(
            bodies, np.split(flat_ids.to_numpy(), id_offsets[1:-1]), strict=True
        ):
            # Strip the dummy prefix space added during encoding.
            if (
                next((token for token in token_ids if token not in self.silent), None)
                in self.spaced
            ):
                body = body[1:]
            try:
                texts.append(body.decode())
            except UnicodeDecodeError:
                texts.append(
                    body.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                )
        return pa.array(texts, pa.string())

    def _marked(self, text: str) -> str:
        return text and self.prefix + text.replace(" ", _SPACE)

    def _spell(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Map each character to a symbol, falling back to one per UTF-8 byte if it is unknown."""
        escaped_texts = [self._marked(text) for text in texts]
        char_codes = code_points("".join(escaped_texts))
        symbols = self.symbols.take(char_codes, mode="clip")
        text_offsets = offsets(list(map(len, escaped_texts)))
        unknown_idx = np.flatnonzero(symbols < 0)
        symbol_counts = np.ones(len(char_codes), int)
        symbol_counts[unknown_idx] += np.searchsorted(
            [0x80, 0x800, 0x10000], char_codes[unknown_idx], side="right"
        )
        fallback_bytes = (
            char_codes[unknown_idx].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        symbols = np.repeat(symbols, symbol_counts)
        symbols[symbols < 0] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return symbols, offsets(symbol_counts)[text_offsets]


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the full `text` into an `ids` column, without BOS or EOS tokens.

    Every row is returned and there is no shuffle. Null or empty text yields an empty list. Strings
    such as ``</s>`` are encoded as plain text. Tied merges are applied leftmost first.
    """
    return docs.withColumn(
        "ids", map_texts(model.encode, "array<int>", "text", _CHUNK_BYTES)
    )


def decode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the token `ids` into a `decoded` text column.

    A null list is treated as empty, and null or out-of-vocabulary ids are skipped.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(
                batch.value_lengths().to_numpy(), _CHUNK_BYTES // 4
            ):
                yield model.decode(batch[chunk])

    valid_ids = F.filter("ids", lambda token: token.between(0, len(model.surfaces) - 1))
    ids = coalesce(valid_ids, array()).cast("array<int>")
    return docs.withColumn("decoded", arrow_udf(decode, "string")(ids))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run the equivalent of `encode_documents` then `decode_documents` in a single Python UDF."""

    def encode_and_decode(texts: list[str]) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    temp_col = unique_column_name(docs, "tokens")
    result = map_texts(
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
        "text",
        _CHUNK_BYTES,
    )
    fields = {field: col(temp_col)[field] for field in ("ids", "decoded")}
    return docs.withColumn(temp_col, result).withColumns(fields).drop(temp_col)

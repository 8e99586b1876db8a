"""Token ids of a corpus as flat binary files that a training job can map into memory.

A folder holds shards in document order. Of each shard, ``.bin`` has the token ids of all its
documents one after another as little-endian unsigned integers, of two bytes if the vocabulary
allows and else of four; ``.off`` has the place of each document's first id, and at last the
number of ids, as 64-bit integers; ``.doc`` has the doc_ids. The table ``shards`` beside them
lists the shards with the number of ids and documents before each, from prefix sums.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ordermart.llm.words import pieces

#: Encoded words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 700_000
#: Stands for a null doc_id in the files.
NO_ID = -(2**63)
_CUT = re.compile(r"(?<=\S)(?= \S)")
_ENDS = (",", ".")
_SPACES = [chr(i) for i in range(0x3001) if chr(i).isspace()]


def _runs_on(text: str) -> bool:
    """Whether a run of white space has a space inside, where text can't be cut."""
    kinds = [space for space in _SPACES if space in text]
    return text[-1:] == " " and text[-2:-1].isspace() or any(f"{a} {b}" in text for a in kinds for b in kinds)


class Encoder:
    """Encodes whole texts with a tokenizer that splits before single spaces.

    Byte-level BPE never joins a word to the one before a single space, so words are encoded with
    their space once and then looked up. The ids are those of the whole text.
    """

    def __init__(self, file: str, kind: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.kind = np.dtype(kind)
        self.known: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        # A character of a byte-level token stands for one byte; added tokens are written as they are.
        self.widths = np.zeros(max([*self.tokenizer.get_vocab().values(), *added]) + 1, dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.widths[i] = len(token.encode() if i in added else token)
        self.ends = {end: self._codes([end])[0].tobytes() for end in _ENDS}

    def _codes(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(code.ids, dtype=self.kind) for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode new words after a space, all at once where they have no white space at an end.

        A comma or full stop after a letter is a token of its own, so the word before it is looked
        up or learned without it.
        """
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        ended = [word for word in words if word[-1:] in _ENDS and word[-2:-1].isalpha() and word[-2] < "\u0250"]
        new = (words.difference(ended) | {word[:-1] for word in ended}).difference(self.known)
        joined = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
        if joined:
            ids = self._codes([" " + " ".join(joined)])[0]
            ends = np.cumsum([len(word.encode()) + 1 for word in joined])
            cuts = np.searchsorted(np.cumsum(self.widths[ids]), ends)
            code, width, start = ids.tobytes(), self.kind.itemsize, 0
            for word, end in zip(joined, ((cuts + 1) * width).tolist(), strict=True):
                self.known[word] = code[start:end]
                start = end
        rest = list(new.difference(joined))
        for word, ids in zip(rest, self._codes([" " + word for word in rest]), strict=True):
            self.known[word] = ids.tobytes()
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.ends[word[-1]]

    def encode(self, text: str) -> bytes:
        last = ""
        if _runs_on(text):
            first, *words = _CUT.split(text)
            words, last = [word[1:] for word in words[:-1]], "".join(words[-1:])
        else:
            first, *words = text.split(" ")
        out = list(map(self.known.get, words))
        if None in out:
            self._learn({word for word, code in zip(words, out, strict=True) if code is None})
            out = [self.known[word] if code is None else code for word, code in zip(words, out, strict=True)]
        first = self._codes([first])[0].tobytes()
        return b"".join([first, *out, self._codes([last])[0].tobytes() if last else b""])


@functools.cache
def _encoder(file: str, kind: str) -> Encoder:
    """One for each Python worker, which keeps its words from task to task."""
    return Encoder(file, kind)


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode whole texts and write them in ascending order of doc_id.

    docs: doc_id (integer), text; other columns are ignored. Each document ends with ``end_id``,
    and a null text is that id alone. Null doc_ids come first; rows with equal doc_id are ordered
    by text. folder: a new folder that all executors reach, as a path or URI. A lost task writes
    its shard again under another name, and only shards of completed tasks are listed.
    """
    kind = "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"
    schema = "part int, shard string, kind string, documents long, tokens long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), uuid.uuid4().hex
        system, path = _open(folder)
        encoder, end = _encoder(tokenizer_file, kind), np.array([end_id], dtype=kind).tobytes()
        documents = tokens = 0
        with (
            system.open_output_stream(f"{path}/{shard}.bin") as ids,
            system.open_output_stream(f"{path}/{shard}.off") as offsets,
            system.open_output_stream(f"{path}/{shard}.doc") as names,
        ):
            offsets.write(np.zeros(1, dtype="<i8").tobytes())
            for piece in pieces(batches, "text"):
                codes = [encoder.encode(text or "") + end for text in piece.column("text").to_pylist()]
                ends = tokens + np.cumsum([len(code) for code in codes]) // len(end)
                ids.write(b"".join(codes))
                offsets.write(ends.astype("<i8").tobytes())
                names.write(pc.fill_null(piece.column("doc_id"), NO_ID).to_numpy().astype("<i8").tobytes())
                documents, tokens = documents + len(codes), int(ends[-1])
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "shard": shard, "kind": kind, "documents": documents, "tokens": tokens}],
            pa.schema([("part", pa.int32()), ("shard", pa.string()), ("kind", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    system, path = _open(folder)
    system.create_dir(path)
    ordered = docs.select(docs.doc_id.cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows, before = [], [0, 0]
    for row in sorted(ordered.mapInArrow(write, schema).collect()):  # a row for each shard
        rows.append((row.shard, row.kind, row.documents, row.tokens, *before))
        before = [before[0] + row.documents, before[1] + row.tokens]
    names = "shard string, kind string, documents long, tokens long, documents_before long, tokens_before long"
    docs.sparkSession.createDataFrame(rows, names).coalesce(1).write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of a folder back.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids, the document's ids
    as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            offsets, names = (np.frombuffer(_mapped(system, f"{path}/{shard['shard']}.{x}"), "<i8") for x in ("off", "doc"))
            ids = np.frombuffer(_mapped(system, f"{path}/{shard['shard']}.bin"), shard["kind"])
            first = 0
            while first < len(names):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), side="right")) - 1)
                own = offsets[first : last + 1]
                wide = ids[own[0] : own[-1]].astype("<u4")
                code = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), last - first, [None, pa.py_buffer((own - own[0]) * 4), pa.py_buffer(wide)]
                )
                doc = pa.array(names[first:last], mask=names[first:last] == NO_ID)
                columns = [doc, pa.array(own[:-1] + shard["tokens_before"]), pa.array(np.diff(own)), code.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                first = last

    shards = spark.read.parquet(f"{folder}/shards").where("documents > 0")
    return shards.repartition(max(1, shards.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _mapped(system: pyarrow.fs.FileSystem, path: str) -> pa.Buffer:
    """A file's bytes, mapped into memory where the file system is local."""
    if isinstance(system, pyarrow.fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with system.open_input_file(path) as file:
        return file.read_buffer()

"""Token ids of documents in flat binary files that can be memory-mapped.

A token file set is a folder of shards.  Shard ``<name>.bin`` holds the ids of
its documents end to end as little-endian unsigned integers of 2 or 4 bytes,
and ``<name>.idx`` holds, as signed 64-bit integers, ``n + 1`` offsets in ids
followed by the ``n`` document ids.  The manifest lists the shards in document
order; the number of ids before each shard is a prefix sum over the manifest.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barograph.llm.frames import map_batches, read_text_table, stage
from barograph.session import join_path, new_run_dir

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000

# Letters whose lower-case form and byte mapping are plain, then at most one run of punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_alphabet() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies: itself, or the next free code point from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Encodes texts word by word, keeping the ids of words already seen.

    It suits vocabularies that drop white space and lower the case, where the
    ids of a text are those of its words in order.  A word is kept with its ids
    as little-endian bytes, so a text is one join of bytes.  Plain words go
    straight to the merge model; all others through the whole tokenizer.
    """

    def __init__(self, path: str, dtype: str = "<u4"):
        super().__init__()
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = f.read()
        self.tokenizer = Tokenizer.from_str(spec)
        if "Removed" not in json.dumps(json.loads(spec)["pre_tokenizer"]):
            raise ValueError(f"{path} keeps white space in its tokens; encode whole texts instead")
        self.model = self.tokenizer.model
        self.dtype = dtype
        self.alphabet = _byte_alphabet()

    def _plain_ids(self, piece: str) -> list[int]:
        if not piece.isascii():
            piece = "".join(map(self.alphabet.__getitem__, piece.encode()))
        return [t.id for t in self.model.tokenize(piece)] if piece else []

    def __missing__(self, word: str) -> bytes:
        m = _PLAIN.fullmatch(word)
        if m:
            ids = self._plain_ids(m[1].lower()) + self._plain_ids(m[2])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        out = self[word] = np.array(ids, self.dtype).tobytes()
        return out

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes; none for null."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_ENCODERS: dict[tuple[str, str], WordEncoder] = {}


def encoder(path: str, dtype: str = "<u4") -> WordEncoder:
    """The encoder of this Python worker for a vocabulary; later tasks reuse its words."""
    if (path, dtype) not in _ENCODERS:
        _ENCODERS[path, dtype] = WordEncoder(path, dtype)
    return _ENCODERS[path, dtype]


def _file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri else f"file://{os.path.abspath(uri)}")


_MANIFEST = pa.schema([("shard", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``folder``, in ascending doc_id order.

    Each document's ids are followed by ``end_id``; a null text has that id
    alone.  Rows with equal doc_id are kept, ordered by text.  A repeated task
    writes shards of new names, and only those of the attempt that counted
    are in the manifest.  Returns the manifest: shard, first_doc, n_docs,
    n_ids and base, the number of ids before the shard.
    """
    dtype = f"<u{id_bytes}"

    def write(batches):
        encode = encoder(vocabulary, dtype).encode
        fs, root = _file_system(folder)
        name, end = uuid.uuid4().hex, np.array([end_id], dtype).tobytes()
        fs.create_dir(root, recursive=True)
        doc_ids, lengths = [], []
        with fs.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                doc_ids.append(batch.column(0).to_numpy())
                for text in batch.column(1):
                    ids = encode(text.as_py()) + end
                    lengths.append(len(ids) // id_bytes)
                    out.write(ids)
        if lengths:
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            doc_ids = np.concatenate(doc_ids)
            with fs.open_output_stream(f"{root}/{name}.idx") as out:
                out.write(np.concatenate([offsets, doc_ids]).astype("<i8").tobytes())
            row = {"shard": [name], "first_doc": [int(doc_ids[0])], "n_docs": [len(lengths)], "n_ids": [int(offsets[-1])]}
            yield pa.RecordBatch.from_pydict(row, schema=_MANIFEST)

    from pyspark.sql.pandas.types import from_arrow_schema

    from barograph.session import ship_barograph

    ship_barograph(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = stage(ordered.mapInArrow(write, from_arrow_schema(_MANIFEST)), "token-manifest")
    before = Window.orderBy("first_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class TokenShard:
    """One shard, memory-mapped where it lies on a mounted file system, else read by ranges."""

    def __init__(self, folder: str, shard: str, n_docs: int, id_bytes: int = 2):
        fs, root = _file_system(folder)
        local = isinstance(fs, pafs.LocalFileSystem)
        opened = pa.memory_map if local else fs.open_input_file
        with opened(f"{root}/{shard}.idx") as f:
            index = np.frombuffer(f.read(), "<i8")
        self.offsets, self.doc_ids = index[: n_docs + 1], index[n_docs + 1 :]
        self.file, self.dtype = opened(f"{root}/{shard}.bin"), np.dtype(f"<u{id_bytes}")

    def ids(self, k: int) -> np.ndarray:
        """The ids of the shard's ``k``-th document."""
        start, end = (int(x) * self.dtype.itemsize for x in self.offsets[k : k + 2])
        return np.frombuffer(self.file.read_at(end - start, start), self.dtype)


_DIGEST = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def token_digests(manifest: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Read token files back: per document its start among all ids, its length and the crc32 of its ids as 32-bit integers."""

    def make():
        def read(rows: dict) -> dict:
            out = {name: [] for name in _DIGEST.names}
            for shard, n_docs, base in zip(rows["shard"], rows["n_docs"], rows["base"]):
                s = TokenShard(folder, shard, n_docs, id_bytes)
                out["doc_id"] += s.doc_ids.tolist()
                out["start"] += (s.offsets[:-1] + base).tolist()
                out["n_tokens"] += np.diff(s.offsets).tolist()
                out["ids_crc32"] += [zlib.crc32(s.ids(k).astype("<u4").tobytes()) for k in range(n_docs)]
            return out

        return read

    spread = manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "shard")
    return map_batches(spread, make, _DIGEST)


def token_files(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token files of all documents, each ended by id 1, and report what they hold."""
    folder = new_run_dir(spark, "token-files")
    folder = join_path(folder, "shards")
    docs = read_text_table(spark, data_dir, "documents", "doc_id", "text")
    return token_digests(write_token_files(docs, folder, vocabulary_path(vocabulary), end_id=1), folder)

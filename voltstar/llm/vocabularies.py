"""Tokenizer files, opened once per Python process.

A file's format follows its name: ``.json`` is read by the tokenizers library, ``.model`` by
sentencepiece. Every worker must see the file under the path given.
"""

from __future__ import annotations

import functools
import os
import re

from voltstar.llm.chunks import ChunkEncoder, id_lists


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def json_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.cache
def piece_model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@functools.cache
def vocabulary_size(path: str) -> int:
    return json_tokenizer(path).get_vocab_size() if path.endswith(".json") else piece_model(path).get_piece_size()


def _splits_words(path: str) -> bool:
    """Whether a tokenizers file splits letters, punctuation and white space before merging.

    True for byte-level pre-tokenizers with the usual letter/number/other pattern, whether it
    is built in or written out, and special tokens without blanks, stops or commas.
    """
    import json

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    parts = spec["pre_tokenizer"] or {}
    parts = parts.get("pretokenizers", [parts])
    built_in = any(p.get("type") == "ByteLevel" and p.get("use_regex") and not p.get("add_prefix_space") for p in parts)
    written = any(p.get("type") == "Split" and re.search(r"\[\\p\{L\}\]\+\|.*\[\^\\s\\p\{L\}\\p\{N\}\]\+$", p["pattern"].get("Regex", "")) for p in parts)
    plain = all(not re.search(r"[\s.,!?;:]", t["content"]) and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])
    return (built_in or written) and plain


@functools.cache
def joins_words(path: str) -> bool:
    """Whether some piece of a sentencepiece model runs on into the next word, or the model
    rewrites or drops white space, so that words can't be encoded one by one."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    rules = proto.normalizer_spec
    mended = bool(rules.precompiled_charsmap) or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
    own = any(p.type == p.USER_DEFINED for p in proto.pieces)
    return mended or own or proto.trainer_spec.model_type != proto.trainer_spec.BPE or any(re.search("[^▁]▁", p.piece) for p in proto.pieces)


@functools.cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """The process's encoder for a file; ids as the library's own call without added tokens gives them."""
    if path.endswith(".json"):
        tokenizer, words = json_tokenizer(path), _splits_words(path)
        return ChunkEncoder(lambda texts: id_lists([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), stops=words, whole=not words)
    model, joined = piece_model(path), joins_words(path)
    return ChunkEncoder(lambda texts: id_lists(model.encode(texts, num_threads=1)), pieces=not joined, whole=joined)

"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_BPE_FILE = "byte_bpe_50k.json"

# Bytes that the file stores as the same code point. The rest map, in order, to code points 256+.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """``tokens`` holds the bytes of each id. ``merges`` maps an id pair to (rank, merged id)."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    specials: dict[bytes, int]


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``$TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / default_name


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from ``path``, defaulting to ``DEFAULT_BPE_FILE`` in ``$TOKENIZER_DIR``.

    The vocabulary is serialized with each task, so executors do not need a copy of the file.
    """
    file = resolve_tokenizer_path(path, DEFAULT_BPE_FILE)
    config = json.loads(file.read_text("utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")

    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}

    ids = config["model"]["vocab"]
    merges = config["model"]["merges"]
    specials = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token)) for token, token_id in ids.items()
    }
    id_to_bytes |= {token_id: content for content, token_id in specials.items()}
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
    return Vocabulary(
        tokens=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_ids=[
            ids[character] for character in sorted(char_to_byte, key=char_to_byte.get)
        ],
        merges={
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        },
        specials=specials,
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )

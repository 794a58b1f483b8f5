"""Open uploaded SQLite files in memory. The files are untrusted and often corrupt."""

import sqlite3
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from skyledger.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SQLITE_MAGIC = b"SQLite format 3\0"
_SQLITE_HEADER_BYTES = 100
_SQLITE_MAX_PAGE_SIZE = 65536


class InvalidFileError(Exception):
    """Raised when a file cannot be imported. The message gives the reason."""


@contextmanager
def open_database(content: bytes | None) -> Iterator[sqlite3.Connection]:
    """Yield a connection. Raise :class:`InvalidFileError` on corruption found on open or in use."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.text_factory = lambda raw_bytes: raw_bytes.decode(errors="replace")
        try:
            conn.deserialize(_prepare_database_image(content))
            yield conn
        except (sqlite3.Error, UnicodeDecodeError) as error:
            raise InvalidFileError(f"damaged: {error}") from error


def has_table(conn: sqlite3.Connection, table: str) -> bool:
    """Return whether the table exists. Views are excluded, as their queries may never terminate."""
    query = (
        "SELECT 1 FROM sqlite_master WHERE type = 'table' AND name = ? COLLATE NOCASE"
    )
    return conn.execute(query, [table]).fetchone() is not None


def require_columns(
    conn: sqlite3.Connection, table: str, columns: Iterable[str]
) -> None:
    """Raise :class:`InvalidFileError` if the table lacks any of ``columns`` (case-insensitive)."""
    cursor = conn.execute("SELECT lower(name) FROM pragma_table_xinfo(?)", [table])
    actual_columns = {name for (name,) in cursor}
    if missing := [name for name in columns if name.lower() not in actual_columns]:
        raise InvalidFileError(f"no column {', '.join(missing)}")


def _prepare_database_image(content: bytes | None) -> bytes:
    """Validate the file and patch it for in-memory use. Offsets refer to the SQLite file header."""
    if not content:
        raise InvalidFileError("no content")
    if not content.startswith(_SQLITE_MAGIC):
        raise InvalidFileError("not a database")
    # SQLite detects missing pages, but silently zero-pads a truncated last page.
    page_size = int.from_bytes(content[16:18])
    n_pages = int.from_bytes(content[28:32])
    declared_size = n_pages * (_SQLITE_MAX_PAGE_SIZE if page_size == 1 else page_size)
    if len(content) < max(declared_size, _SQLITE_HEADER_BYTES):
        raise InvalidFileError("cut short")
    # An in-memory database cannot use a write-ahead log, so disable WAL mode in the header.
    return content[:18] + b"\x01\x01" + content[20:]

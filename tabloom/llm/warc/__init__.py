"""Content-addressed web archive that deduplicates payloads and reconstructs WARC records with a join."""

from tabloom.llm.warc.archive import Archive, archive_pages, archive_records
from tabloom.llm.warc.files import read_warc_files, write_warc_files

__all__ = [
    "Archive",
    "archive_pages",
    "archive_records",
    "read_warc_files",
    "write_warc_files",
]

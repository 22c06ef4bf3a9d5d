"""Pure-Python, character-by-character reference parser for exports, used to verify the Spark jobs."""

import io
import zipfile
import zlib

from rollbook.schema import COLUMN_HEADERS, REQUIRED_COLUMNS
from rollbook.settings import MISSING_TOKENS


def split(text):
    """Parse CSV text and return its complete records and whether it ends in an unclosed quote."""
    records, record, cell, state = [], [], "", "start"
    for character in text.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted":
            cell, state = (
                (cell, "closed") if character == '"' else (cell + character, state)
            )
        elif character == '"' and state in ("start", "closed"):
            cell = cell + '"' * (state == "closed")
            state = "quoted"
        elif character == ",":
            record, cell, state = [*record, cell], "", "start"
        elif character in "\r\n":
            if record or state != "start":
                records.append([*record, cell])
            record, cell, state = [], "", "start"
        else:
            cell, state = cell + character, "plain"
    return records, state == "quoted"


def read_text(text):
    """Validate CSV text and return its verdict and data rows (None if invalid)."""
    records, has_unclosed_quote = split(text or "")
    if has_unclosed_quote or not records or max(map(len, records)) > len(records[0]):
        return "bad_csv", None
    headers = [header.strip() for header in records[0]]
    if any(set(COLUMN_HEADERS[name]).isdisjoint(headers) for name in REQUIRED_COLUMNS):
        return "missing_column", None
    rows = []
    for record in records[1:]:
        cells = dict(reversed(list(zip(headers, record))))
        non_missing = {
            header: cell for header, cell in cells.items() if cell not in MISSING_TOKENS
        }
        rows.append(
            [
                next(filter(None, map(non_missing.get, aliases)), None)
                for aliases in COLUMN_HEADERS.values()
            ]
        )
    return "ok", rows


def read_download(download):
    """Validate a download and return its verdict and data rows (None if unusable)."""
    if (download["export_status"] or "").upper() != "SUCCEEDED":
        return "not_succeeded", None
    try:
        archive = zipfile.ZipFile(io.BytesIO(download["payload"] or b""))
        csv_names = [name for name in archive.namelist() if name[-4:].upper() == ".CSV"]
        return (
            read_text(archive.read(csv_names[0]).decode())
            if csv_names
            else ("no_csv", None)
        )
    except (zipfile.BadZipFile, zlib.error):
        return "bad_zip", None
    except UnicodeDecodeError:
        return "not_utf8", None


def latest_usable_downloads(downloads):
    """Return the ID and rows of the latest usable download for each report that has one."""
    latest_by_report = {}
    for download in sorted(
        downloads, key=lambda d: (d["requested_at"], d["download_id"])
    ):
        verdict, rows = read_download(download)
        if verdict == "ok":
            latest_by_report[download["report_id"]] = download["download_id"], rows
    return latest_by_report

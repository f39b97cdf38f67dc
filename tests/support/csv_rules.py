"""Reference implementation of CSV ingestion, using a character-by-character state machine."""

from shelfscope.schema import CATALOG_COLUMNS


def parse_valid_records(content: str) -> list[list[str]]:
    """Parse the contents of a CSV file and return the fields of each valid game record."""
    records, fields, state = [], [""], "new record"
    for char in content + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char in "\r\n":
            records += [] if state == "new record" else [fields]
            fields, state = [""], "new record"
        elif char == ",":
            fields, state = [*fields, ""], "new field"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            break
        else:
            fields[-1] += char
            state = "plain"
    header_flags = [
        tuple(map(str.lower, fields)) == CATALOG_COLUMNS for fields in records
    ]
    return [
        fields
        for fields, is_header in zip(records, header_flags)
        if header_flags[0] and not is_header and len(fields) == len(CATALOG_COLUMNS)
    ]


def build_expected_games(files: dict[str, str]) -> list[tuple]:
    """Return ``(row_no, file_name, name, header_image)`` for each game, ordered by file name."""
    games = [
        (file_name, fields)
        for file_name in sorted(files)
        for fields in parse_valid_records(files[file_name])
    ]
    return [
        (row_no, file_name, fields[1] or None, fields[-1] or None)
        for row_no, (file_name, fields) in enumerate(games, start=1)
    ]

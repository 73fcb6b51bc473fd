"""Reference SQL (DuckDB dialect) stating what the archive index decoder returns.

Runs over an ``archive_index`` view (``path``, ``content``, ...), one row per
index file, and serves as a test oracle for
:func:`termclick.sources.archive.read_archive_index`.
"""

# Each complete 4-byte group is one little-endian length: the hex digits of
# its bytes are read in reverse order.  Trailing bytes that do not complete a
# group are ignored; offsets are running sums of the lengths before a record.
READ_ARCHIVE_INDEX = r"""
WITH entries AS (
    SELECT substr(path, 1, length(path) - 4) AS path, hex(content) AS h,
           unnest(range(octet_length(content) // 4)) AS record_no
    FROM archive_index
),
lengths AS (
    SELECT path, record_no,
           ('0x' || substr(h, 8 * record_no + 7, 2) || substr(h, 8 * record_no + 5, 2)
                 || substr(h, 8 * record_no + 3, 2) || substr(h, 8 * record_no + 1, 2))::UBIGINT::BIGINT
               AS length
    FROM entries
)
SELECT path, record_no,
       (coalesce(sum(length) OVER (PARTITION BY path ORDER BY record_no), 0) - length)::BIGINT AS "offset",
       length
FROM lengths
"""

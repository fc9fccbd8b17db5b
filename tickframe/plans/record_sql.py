"""Reference SQL (DuckDB dialect) for record jobs (views ``books`` and ``book_changes``)."""

VALIDATE_RECORDS_SQL = """
SELECT seq,
  list_filter([CASE WHEN title IS NULL THEN 'title' END, CASE WHEN author IS NULL THEN 'author' END,
               CASE WHEN synopsis IS NULL THEN 'synopsis' END], lambda x: x IS NOT NULL) AS missing,
  title IS NOT NULL AND author IS NOT NULL AND synopsis IS NOT NULL AS valid
FROM book_changes WHERE op = 'insert'"""

LOOKUP_RECORDS_SQL = """
SELECT * FROM books b WHERE EXISTS (SELECT 1 FROM book_changes c WHERE c._id = b._id)"""

"""Batch SQL stating the final result of each stream job over the whole log table.

A finite replay of the table through a stream job must end with exactly
these rows (windows on arrival time, aligned to the epoch, ``[start, end)``).
"""

from quarry.plans.logs import LOG_RECORDS_SQL

# Words of a line: pieces between single spaces, trailing empty pieces dropped,
# an empty line giving one empty word.
_WORDS = """WITH w AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN ['']
                                  WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                                  ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM log_lines)
"""


def _start(seconds: int, shift: str = "0") -> str:
    us = seconds * 1_000_000
    return f"make_timestamp((CAST(floor(epoch_us(received_at) / {us}) AS BIGINT) - {shift}) * {us})"


STREAM_RUNNING_WORD_COUNTS_SQL = _WORDS + "SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM w GROUP BY word"

STREAM_BATCH_WORD_COUNTS_SQL = _WORDS + f"""SELECT {_start(40)} AS window_start,
  {_start(40)} + INTERVAL 40 SECOND AS window_end, word, CAST(COUNT(*) AS BIGINT) AS count
FROM w GROUP BY ALL"""

STREAM_SLIDING_WORD_COUNTS_SQL = _WORDS + f"""SELECT {_start(10, 'k')} AS window_start,
  {_start(10, 'k')} + INTERVAL 30 SECOND AS window_end, word, CAST(COUNT(*) AS BIGINT) AS count
FROM w, range(3) r(k) GROUP BY ALL"""

STREAM_WINDOW_ELEMENT_COUNT_SQL = _WORDS + f""", e AS (SELECT DISTINCT {_start(10)} AS batch_start, word FROM w)
SELECT batch_start - INTERVAL (10 * k) SECOND AS window_start,
       batch_start - INTERVAL (10 * k) SECOND + INTERVAL 30 SECOND AS window_end, CAST(COUNT(*) AS BIGINT) AS elements
FROM e, range(3) r(k) GROUP BY ALL"""

STREAM_ERRORS_PER_MINUTE_SQL = f"""SELECT {_start(60)} AS window_start, {_start(60)} + INTERVAL 60 SECOND AS window_end,
  CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COUNT(*) FILTER (WHERE trim(string_split(regexp_replace(value, '-+$', ''), '-')[5]) = 'ERROR') AS BIGINT) AS errors
FROM log_lines GROUP BY ALL"""

STREAM_LOG_LEVEL_COUNTS_SQL = """SELECT string_split(regexp_replace(value, '-+$', ''), '-')[5] AS field,
CAST(COUNT(*) AS BIGINT) AS count FROM log_lines
WHERE contains(value, 'ERROR') OR contains(value, 'INFO') GROUP BY 1"""

STREAM_WORDS_TO_FOLDER_SQL = _WORDS + "SELECT CAST(received_at AS TIMESTAMP) AS received_at, word FROM w"

_IN_TIME = "WITH r AS (SELECT * FROM (" + LOG_RECORDS_SQL + ") WHERE received_at <= logged_at + INTERVAL 1 HOUR)"

STREAM_ERROR_INCIDENTS_SQL = _IN_TIME + """,
e AS (SELECT *, lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at) AS before FROM r WHERE level = 'ERROR'),
n AS (SELECT *, SUM(CASE WHEN before IS NULL OR logged_at > before + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY host ORDER BY logged_at ROWS UNBOUNDED PRECEDING) AS i FROM e)
SELECT host, MIN(logged_at) AS started_at, MAX(logged_at) AS ended_at, CAST(COUNT(*) AS BIGINT) AS errors,
  list_sort(list(DISTINCT component)) AS components FROM n GROUP BY host, i"""

STREAM_ERRORS_AFTER_WARNINGS_SQL = _IN_TIME + """
SELECT w.host, w.logged_at AS warned_at, e.logged_at AS failed_at, w.component AS warning_component, w.message AS warning,
  e.component AS error_component, e.message AS error
FROM r w JOIN r e ON w.host = e.host AND e.logged_at BETWEEN w.logged_at AND w.logged_at + INTERVAL 30 MINUTE
WHERE w.level = 'WARN' AND e.level = 'ERROR'"""

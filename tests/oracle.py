"""Compare a Spark result with DuckDB expected-result SQL over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ["song_catalog", "play_log", "log_lines", "known_users", "loaded_plays"]


def duckdb_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pylist()


def _cell(x, digits=6):
    if x is None:
        return None
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, digits)
    if isinstance(x, decimal.Decimal):
        return round(float(x), digits)
    if isinstance(x, datetime.datetime):
        return x.replace(tzinfo=None)
    if isinstance(x, (list, tuple)):
        return tuple(_cell(y, digits) for y in x)
    if isinstance(x, dict):
        return tuple(sorted((k, _cell(v, digits)) for k, v in x.items()))
    return x


def normalise(rows, columns, digits=6) -> list:
    out = [tuple(_cell(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(df, data_dir: str, sql: str, digits=6) -> list:
    """Differences between the Spark rows and the DuckDB rows, as a multiset (empty if equal)."""
    got = normalise([r.asDict(recursive=True) for r in df.collect()], df.columns, digits)
    exp = normalise(duckdb_rows(data_dir, sql), df.columns, digits)
    if got == exp:
        return []
    diffs = [f"rows: spark {len(got)} vs duckdb {len(exp)}"]
    gs, es = set(got), set(exp)
    diffs += [f"only spark: {r}" for r in list(gs - es)[:5]]
    diffs += [f"only duckdb: {r}" for r in list(es - gs)[:5]]
    if not (gs - es) and not (es - gs):
        diffs.append("same distinct rows, different multiplicities")
    return diffs

"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, con, sql):
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = sorted(rows_of_spark(spark_df), key=key)
    want = sorted(rows_of_duck(con, sql), key=key)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:3]

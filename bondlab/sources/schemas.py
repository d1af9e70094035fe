"""Declared schemas of the source tables.

Every job reads with these schemas, so a file whose columns drift in name or
type fails at read time instead of producing silently wrong weights.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, I, L, B = (T.StringType(), T.DoubleType(), T.DateType(),
                         T.TimestampType(), T.IntegerType(), T.LongType(),
                         T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "issuers": _schema(("ticker", S), ("issuer_name", S), ("sector", S), ("list_name", S)),
    "bond_master": _schema(
        ("bond_id", S), ("ticker", S), ("name", S), ("coupon", D), ("amount", D),
        ("issue_date", DT), ("stated_maturity", DT), ("called_date", DT),
        ("first_call_date", DT), ("country", S), ("capital_tier", S),
        ("payment_rank", S), ("industry_group", S), ("pricing_source", S),
        ("obligor_id", L), ("local_code", S)),
    "bond_snapshot": _schema(("bond_id", S), ("price", D), ("yld", D), ("duration", D)),
    "bond_quotes": _schema(
        ("bond_id", S), ("src", S), ("dt", DT), ("ticker", S), ("px_mid", D),
        ("px_bid", D), ("px_ask", D), ("z_spread", D), ("oas_duration", D),
        ("ytm", D), ("loaded_at", TS)),
    "bond_cash_flows": _schema(("bond_id", S), ("pay_date", DT), ("flow", S), ("amount", D)),
    "agency_ratings": _schema(("bond_id", S), ("sp", S), ("moody", S), ("fitch", S),
                              ("composite", S)),
    "index_members": _schema(("index_id", S), ("bond_id", S)),
    "obligor_ratings": _schema(("obligor_id", L), ("agency_1", S), ("agency_2", S),
                               ("agency_3", S), ("agency_4", S), ("agency_5", S)),
    "local_ratings": _schema(("local_code", S), ("rating", S)),
    "credit_scale": _schema(("rating", S), ("scale_name", S), ("score", I), ("canonical", B)),
    "market_holidays": _schema(("calendar_name", S), ("holiday_date", DT), ("holiday_name", S)),
}

# Quote value columns carried by the price history.
QUOTE_FIELDS = ("px_mid", "px_bid", "px_ask", "z_spread", "oas_duration", "ytm")

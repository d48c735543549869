"""Declared schemas of the raw event tables (streams never infer)."""

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS, _D, _DEC = T.TimestampNTZType(), T.DoubleType(), T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOADS = _schema(
    ("load_id", _L), ("account_id", _L), ("party_type", _I), ("ts", _TS), ("recorded_at", _TS),
    ("amount", _DEC), ("status_category", _I), ("load_type", _S), ("load_category", _S),
    ("load_subcategory", _S), ("payer_id", _L), ("payer_type", _I), ("payer_name", _S),
    ("payer_vertical", _S), ("payer_country", _S), ("payee_country", _S),
    ("is_in_network", _B), ("request_id", _L), ("value_segment", _I), ("tier", _I))

SPENDS = _schema(
    ("spend_id", _L), ("account_id", _L), ("party_type", _I), ("ts", _TS), ("recorded_at", _TS),
    ("amount", _DEC), ("status_category", _I), ("usage_type", _S), ("usage_category", _S),
    ("usage_subcategory", _S), ("merchant_code", _I), ("merchant", _S), ("currency", _S),
    ("end_country", _S), ("bank_name", _S), ("is_card_not_present", _B), ("is_fx", _B),
    ("is_cross_country", _B), ("is_auto_withdrawal", _B))

FEES = _schema(
    ("fee_id", _L), ("account_id", _L), ("party_type", _I), ("ts", _TS), ("recorded_at", _TS),
    ("amount", _DEC), ("transaction_code", _I), ("item", _S), ("fee_type", _S),
    ("subcategory", _S), ("category", _S), ("activity", _S), ("loader_id", _L),
    ("bearer_type", _I), ("bearer_category", _I), ("is_fx", _B), ("is_cross_country", _B),
    ("is_charged_offline", _B))

OPPORTUNITIES = _schema(
    ("opportunity_id", _L), ("parent_id", _L), ("modified_at", _TS), ("stage", _S),
    ("opportunity_type", _S), ("diligence_status", _S), ("probability", _D),
    ("monthly_commitment_amount", _DEC), ("expected_volume_amount", _DEC),
    ("expected_revenue_amount", _DEC), ("forecast_revenue_amount", _DEC))

SCORE_HISTORY = _schema(
    ("account_id", _L), ("tenure_years", _D), ("tenure_days", _I), ("model_label", _S),
    ("vertical", _S), ("ltv", _D), ("ltv_2", _D), ("local_rank", _I), ("global_rank", _I),
    ("churn", _D), ("churn_category", _S), ("scored_at", _TS), ("updated_at", _TS),
    ("horizon_at", _TS), ("model_created_at", _TS))

"""Explicit schemas of the operational source tables.

Every boundary (Parquet, CSV, JDBC) reads with one of these instead of
inferring, so a dirty file cannot silently change a column's type.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("transaction_timestamp", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_category_code", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("merchant_country", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("card_number_masked", T.StringType()),
    T.StructField("authorization_code", T.StringType()),
    T.StructField("processor_response_code", T.StringType()),
    T.StructField("is_recurring", T.BooleanType()),
    T.StructField("reference_transaction_id", T.LongType()),
    T.StructField("customer_ip_address", T.StringType()),
    T.StructField("customer_location_city", T.StringType()),
    T.StructField("customer_location_state", T.StringType()),
    T.StructField("customer_location_country", T.StringType()),
    T.StructField("transaction_location_lat", T.DoubleType()),
    T.StructField("transaction_location_lon", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])

CUSTOMER_PROFILES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_since", T.DateType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("income_bracket", T.StringType()),
    T.StructField("employment_status", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("kyc_status", T.StringType()),
    T.StructField("last_profile_update", T.TimestampType()),
])

CUSTOMER_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("joint_customer_ids", T.ArrayType(T.LongType())),
    T.StructField("account_status", T.StringType()),
    T.StructField("credit_limit", T.DecimalType(18, 2)),
    T.StructField("account_balance", T.DecimalType(18, 2)),
    T.StructField("opening_date", T.DateType()),
    T.StructField("last_account_update", T.TimestampType()),
])

MERCHANT_PROFILES = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_category_code", T.StringType()),
    T.StructField("merchant_registration_country", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("merchant_reputation_score", T.DoubleType()),
    T.StructField("is_high_risk_merchant", T.BooleanType()),
    T.StructField("last_merchant_update", T.TimestampType()),
])

IP_INTELLIGENCE = T.StructType([
    T.StructField("ip_address", T.StringType()),
    T.StructField("is_proxy", T.BooleanType()),
    T.StructField("is_tor", T.BooleanType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ip_risk_score", T.DoubleType()),
    T.StructField("last_updated", T.TimestampType()),
])

FRAUD_LABELS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("is_fraud", T.LongType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("investigation_status", T.StringType()),
    T.StructField("flagged_timestamp", T.TimestampType()),
    T.StructField("resolved_timestamp", T.TimestampType()),
    T.StructField("investigated_by", T.StringType()),
    T.StructField("fraud_amount", T.DecimalType(18, 2)),
    T.StructField("recovery_amount", T.DecimalType(18, 2)),
    T.StructField("notes", T.StringType()),
    T.StructField("label_date", T.DateType()),
    T.StructField("label_time", T.TimestampType()),
])

DRIVER_HOURLY_STATS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("conv_rate", T.FloatType()),
    T.StructField("acc_rate", T.FloatType()),
    T.StructField("avg_daily_trips", T.LongType()),
])

DRIVER_ENTITY_ROWS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("label_driver_reported_satisfaction", T.LongType()),
    T.StructField("val_to_add", T.LongType()),
    T.StructField("val_to_add_2", T.LongType()),
])

DRIVER_STATS_PUSH = T.StructType(
    DRIVER_HOURLY_STATS.fields + [T.StructField("pushed_at", T.TimestampType())]
)

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "customer_profiles": CUSTOMER_PROFILES,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "merchant_profiles": MERCHANT_PROFILES,
    "ip_intelligence": IP_INTELLIGENCE,
    "fraud_labels": FRAUD_LABELS,
    "driver_hourly_stats": DRIVER_HOURLY_STATS,
    "driver_entity_rows": DRIVER_ENTITY_ROWS,
    "driver_stats_push": DRIVER_STATS_PUSH,
}

# Change-tracking column ("cursor") of each operational table.
CURSORS = {
    "transactions": "ingestion_timestamp",
    "customer_profiles": "last_profile_update",
    "customer_accounts": "last_account_update",
    "merchant_profiles": "last_merchant_update",
    "ip_intelligence": "last_updated",
}

# Natural key of each operational table.
KEYS = {
    "transactions": ["transaction_id"],
    "customer_profiles": ["customer_id"],
    "customer_accounts": ["account_id"],
    "merchant_profiles": ["merchant_id"],
    "ip_intelligence": ["ip_address"],
}

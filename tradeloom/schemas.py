"""Table schemas and category values shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Standard category values. Their order determines the label codes or the precedence of one-hot indicators.
TICKER_PREFIX = "STK"
TICKERS = tuple(f"{TICKER_PREFIX}{number:03d}" for number in range(1, 21))
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SIDES = ("BUY", "SELL")
ACCOUNT_TYPES = ("Institutional", "Retail")
SECTORS = ("Consumer", "Energy", "Finance", "Healthcare", "Technology")

# Columns that are label-encoded (integer codes) or one-hot encoded (one boolean per value) in the encoded table.
FLAG_COLUMNS = ("is_weekend", "is_holiday")
LABEL_COLUMNS = ("stock_ticker", "day_name", *FLAG_COLUMNS)
ONE_HOT_COLUMNS = (
    "transaction_type",
    "customer_account_type",
    "stock_sector",
    "stock_industry",
)

# Categories whose one-hot indicators are required by the reports and the dashboard.
STANDARD_CATEGORIES = {
    "transaction_type": SIDES,
    "customer_account_type": ACCOUNT_TYPES,
    "stock_sector": SECTORS,
}


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the named columns (all by default) to their types, for use as keyword arguments to :func:`table`."""
    return {name: schema[name].dataType for name in names or schema.names}


TRADES = table(
    transaction_id=BIGINT,
    trade_date=DATE,
    customer_id=BIGINT,
    stock_ticker=STRING,
    transaction_type=STRING,
    quantity=BIGINT,
    average_trade_size=DOUBLE,
    cumulative_portfolio_value=DOUBLE,
)

# Followed by one double column per ticker, named with the lowercase ticker.
DAILY_TRADE_PRICES = table(price_date=DATE)

DIM_CUSTOMER = table(
    customer_key=BIGINT,
    customer_id=BIGINT,
    account_type=STRING,
    avg_trade_size_baseline=DOUBLE,
)

DIM_DATE = table(
    date_key=BIGINT,
    calendar_date=DATE,
    day_of_month=INT,
    month_no=INT,
    month_name=STRING,
    quarter_no=INT,
    year_no=INT,
    day_of_week=INT,
    day_name=STRING,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
)

DIM_STOCK = table(
    stock_key=BIGINT,
    stock_ticker=STRING,
    company_name=STRING,
    liquidity_tier=STRING,
    sector=STRING,
    industry=STRING,
)

MERGED_TRADES = table(
    transaction_id=BIGINT,
    trade_date=DATE,
    customer_id=BIGINT,
    stock_ticker=STRING,
    transaction_type=STRING,
    quantity=DOUBLE,
    average_trade_size=DOUBLE,
    customer_account_type=STRING,
    day_name=STRING,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
    stock_liquidity_tier=STRING,
    stock_sector=STRING,
    stock_industry=STRING,
    stock_price=DOUBLE,
    total_trade_amount=DOUBLE,
)

# Followed by one boolean column per one-hot indicator. row_seq increases in arrival order.
ENCODED_TRADES = table(
    row_seq=BIGINT,
    transaction_id=BIGINT,
    trade_date=DATE,
    customer_id=BIGINT,
    stock_ticker=INT,
    quantity=DOUBLE,
    average_trade_size=DOUBLE,
    day_name=INT,
    is_weekend=INT,
    is_holiday=INT,
    stock_liquidity_tier=STRING,
    stock_price=DOUBLE,
    total_trade_amount=DOUBLE,
)

STANDARD_INDICATORS = [
    f"{column}_{value}".lower()
    for column, values in STANDARD_CATEGORIES.items()
    for value in values
]


def build_encoded_schema(*columns: str) -> StructType:
    """Build a schema from the given encoded trade columns (all by default) plus the standard one-hot indicators."""
    return table(
        **select_column_types(ENCODED_TRADES, *columns),
        **dict.fromkeys(STANDARD_INDICATORS, BOOLEAN),
    )


DISPLAY_TRADES = table(row_seq=BIGINT, **select_column_types(MERGED_TRADES))
TRADE_FILE_LINES = table(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)
TRADE_MESSAGES = table(
    message_id=BIGINT, shard_no=INT, sent_at=TIMESTAMP, payload=STRING
)
SAVED_LABEL_LOOKUP = table(
    label_column=STRING, original_values=STRING, encoded_values=STRING
)
SAVED_ONE_HOT_LOOKUP = table(original_column=STRING, new_columns=STRING)
INDICATOR_COLUMNS = table(
    source_column=STRING, item_position=INT, listed_name=STRING, stored_name=STRING
)
ANALYST_REQUESTS = table(request_id=BIGINT, question=STRING, sql_text=STRING)

TABLES = {
    "trades": TRADES,
    "daily_trade_prices": DAILY_TRADE_PRICES,
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
    "dim_stock": DIM_STOCK,
    "merged_trades": MERGED_TRADES,
    "encoded_trades": ENCODED_TRADES,
    "trade_file_lines": TRADE_FILE_LINES,
    "trade_messages": TRADE_MESSAGES,
    "saved_label_lookup": SAVED_LABEL_LOOKUP,
    "saved_one_hot_lookup": SAVED_ONE_HOT_LOOKUP,
    "indicator_columns": INDICATOR_COLUMNS,
    "analyst_requests": ANALYST_REQUESTS,
}

# Tables with additional data-dependent columns, mapped to the type those columns share.
DYNAMIC_COLUMN_TYPES = {"daily_trade_prices": DOUBLE, "encoded_trades": BOOLEAN}

# Maps internal column names to the names used in external files and messages.
EXTERNAL_NAMES = {
    "trade_date": "timestamp",
    "price_date": "date",
    "calendar_date": "date",
    "day_of_month": "day",
    "month_no": "month",
    "quarter_no": "quarter",
    "year_no": "year",
    "label_column": "Column Name",
    "original_values": "Original Value",
    "encoded_values": "Encoded Value",
}

TRADE_MEASURES = ("quantity", "average_trade_size", "cumulative_portfolio_value")

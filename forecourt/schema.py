"""Columns, code lists and table schemas for the fuel-price data."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Maps each column to its source file header, in file order.
HEADER_NAMES = {
    "region": "Regiao - Sigla",
    "state": "Estado - Sigla",
    "city": "Municipio",
    "station_name": "Revenda",
    "station_id": "CNPJ da Revenda",
    "street": "Nome da Rua",
    "street_number": "Numero Rua",
    "address_extra": "Complemento",
    "district": "Bairro",
    "postal_code": "Cep",
    "product": "Produto",
    "collected_on": "Data da Coleta",
    "sale_price": "Valor de Venda",
    "purchase_price": "Valor de Compra",
    "unit": "Unidade de Medida",
    "brand": "Bandeira",
}
SURVEY_COLUMNS = tuple(HEADER_NAMES)

# Warehouse column names: the source headers plus the history table's three lag columns.
PUBLISHED_HEADER_NAMES = {
    **HEADER_NAMES,
    "prev_sale_price": "Valor de Venda Anterior",
    "prev_collected_on": "Data da Coleta Anterior",
    "days_since_prev": "Dias entre Coletas",
}

# Columns expected to be non-null in every record.
REQUIRED_COLUMNS = (
    "region",
    "state",
    "city",
    "station_name",
    "station_id",
    "postal_code",
    "product",
    "collected_on",
    "sale_price",
    "brand",
)

# Valid codes: the six fuels, and Brazil's five regions and 27 federative units.
PRODUCTS = ("DIESEL", "DIESEL S10", "ETANOL", "GASOLINA", "GASOLINA ADITIVADA", "GNV")
REGIONS = ("CO", "N", "NE", "S", "SE")
STATES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
)
CODE_LISTS = {"product": PRODUCTS, "region": REGIONS, "state": STATES}

GASOLINE = "GASOLINA"
ETHANOL = "ETANOL"
DIESELS = ("DIESEL", "DIESEL S10")
UNBRANDED = "BRANCA"

# A series is one product at one station; a visit is one day of a series.
SERIES_KEYS = ("station_id", "product")
VISIT_KEYS = (*SERIES_KEYS, "collected_on")
MONTH_KEYS = ("year", "month")

STATION_COLUMNS = (*SURVEY_COLUMNS[:10], "brand")
LAG_COLUMNS = ("prev_sale_price", "prev_collected_on", "days_since_prev")

_NON_TEXT_TYPES = {
    "collected_on": DateType(),
    "sale_price": DoubleType(),
    "purchase_price": DoubleType(),
    "year": IntegerType(),
    "month": IntegerType(),
    "prev_sale_price": DoubleType(),
    "prev_collected_on": DateType(),
    "days_since_prev": IntegerType(),
    "delivery_no": IntegerType(),
    "last_collected_on": DateType(),
}


def build_schema(*columns: str) -> StructType:
    """Build a typed schema for the given columns, defaulting to string."""
    return StructType(
        [StructField(c, _NON_TEXT_TYPES.get(c, StringType())) for c in columns]
    )


SILVER_SCHEMA = build_schema(*SURVEY_COLUMNS, *MONTH_KEYS)
SILVER_WITH_PATH_SCHEMA = build_schema("path", *SURVEY_COLUMNS, *MONTH_KEYS)
# Silver with every lineage column that a job may write. Rewrites preserve all of them.
SILVER_WITH_LINEAGE_SCHEMA = build_schema(
    *SURVEY_COLUMNS, "path", "file_name", "load_id", "delivery_no", *MONTH_KEYS
)
HISTORY_SCHEMA = build_schema(*SURVEY_COLUMNS, *MONTH_KEYS, *LAG_COLUMNS)
STATIONS_SCHEMA = build_schema(*STATION_COLUMNS)
PUBLISHED_HISTORY_SCHEMA = build_schema(
    *STATION_COLUMNS,
    "product",
    "unit",
    "collected_on",
    "purchase_price",
    "sale_price",
    *LAG_COLUMNS,
)

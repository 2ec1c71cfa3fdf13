"""Declared schemas of the input tables and the tables the jobs publish.

Schemas are never inferred: each table is read with the type declared here.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


NUTRIENTS = (
    "calories",
    "protein",
    "fat",
    "carbohydrate",
    "sugar",
    "sodium",
    "cholesterol",
    "saturated_fat",
    "sugar_alcohol",
    "allulose",
    "erythritol",
    "glucose",
)

NUTRITION_TEXT_COLUMNS = ("food_code", "food_name", "category", "subcategory", "report_no", "serving_size")

MATERIALS_COLUMNS = ("report_no", "product_name", "maker", "product_type", "raw_text", "ordinal", "changed_on")

RAW_MATERIALS = _strings(*MATERIALS_COLUMNS)

FOOD_NUTRITION = _strings(*NUTRITION_TEXT_COLUMNS, *NUTRIENTS)

REGISTRY_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("requested_category", T.StringType(), True),
        T.StructField("start_idx", T.LongType(), True),
        T.StructField("end_idx", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("external_code", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("raw_materials", T.StringType(), True),
        T.StructField("grade", T.IntegerType(), True),
        T.StructField("warning_additive", T.BooleanType(), True),
        T.StructField("calories", T.IntegerType(), True),
        T.StructField("sugar", T.DoubleType(), True),
        T.StructField("sodium", T.DoubleType(), True),
        T.StructField("score", T.ShortType(), True),
        T.StructField("summary", T.StringType(), True),
        T.StructField("deleted_at", T.TimestampType(), True),
    ]
)

CATEGORY = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), True)])

INGREDIENT_MASTER = _strings("code", "name", "ingredient_type", "risk_level", "summary", "description")

INGREDIENT_SYNONYM = T.StructType(
    [
        T.StructField("surface", T.StringType(), True),
        T.StructField("code", T.StringType(), True),
        T.StructField("priority", T.IntegerType(), True),
    ]
)

TOKEN_VECTORS = T.StructType(
    [
        T.StructField("token", T.StringType(), True),
        T.StructField("vector", T.ArrayType(T.FloatType(), True), True),
    ]
)

# Input tables by their file name in a data folder.
TABLES: dict[str, T.StructType] = {
    "raw_materials": RAW_MATERIALS,
    "food_nutrition": FOOD_NUTRITION,
    "registry_pages": REGISTRY_PAGES,
    "product_snapshot": PRODUCT,
    "food_category": CATEGORY,
    "ingredient_master": INGREDIENT_MASTER,
    "ingredient_synonym": INGREDIENT_SYNONYM,
    "token_vectors": TOKEN_VECTORS,
}

# Fields of one nutrition XML item, in API order, and our column names.
NUTRITION_XML_FIELDS = (
    ("FOOD_CD", "food_code"),
    ("FOOD_NM_KR", "food_name"),
    ("FOOD_CAT1_NM", "category"),
    ("FOOD_CAT2_NM", "subcategory"),
    ("ITEM_REPORT_NO", "report_no"),
    ("SERVING_SIZE", "serving_size"),
    ("AMT_NUM1", "calories"),
    ("AMT_NUM3", "protein"),
    ("AMT_NUM4", "fat"),
    ("AMT_NUM6", "carbohydrate"),
    ("AMT_NUM7", "sugar"),
    ("AMT_NUM13", "sodium"),
    ("AMT_NUM23", "cholesterol"),
    ("AMT_NUM24", "saturated_fat"),
    ("AMT_NUM53", "sugar_alcohol"),
    ("AMT_NUM55", "allulose"),
    ("AMT_NUM56", "erythritol"),
    ("AMT_NUM60", "glucose"),
)

# Fields of one materials JSON row and our column names.
MATERIALS_JSON_FIELDS = (
    ("PRDLST_REPORT_NO", "report_no"),
    ("PRDLST_NM", "product_name"),
    ("BSSH_NM", "maker"),
    ("PRDLST_DCNM", "product_type"),
    ("RAWMTRL_NM", "raw_text"),
    ("RAWMTRL_ORDNO", "ordinal"),
    ("CHNG_DT", "changed_on"),
)

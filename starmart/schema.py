"""Declared star schema: one spec per table drives DDL, load casts and quality rules.

Each table has a declared (warehouse) type per column and the raw landing type the
load job receives. Raw landings carry money as ``double`` and ids as ``bigint``;
the published star stores money as ``decimal``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    declared: str            # declared Spark type without length, e.g. 'string', 'decimal(10,2)'
    raw: str                 # type of the column in the raw landing
    header: str              # column header used by the original CSV exports
    width: int | None = None  # maximum length for strings
    nullable: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    foreign_keys: dict[str, str] = field(default_factory=dict)  # fact column -> dimension table

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _parse(c.raw), True) for c in self.columns])

    def declared_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, _parse(c.declared), c.nullable) for c in self.columns])


def _parse(type_name: str) -> T.DataType:
    return T._parse_datatype_string(type_name)


def _col(name, declared, header, width=None, nullable=True, raw=None):
    if raw is None:
        raw = "double" if declared.startswith("decimal") else declared
    return ColumnSpec(name, declared, raw, header, width, nullable)


# Column headers below are those of the original Spanish CSV exports, in declared order.
DIM_CUSTOMER = TableSpec("dim_customer", (
    _col("customer_id", "bigint", "ClienteID", nullable=False),
    _col("name", "string", "Nombre", 100, nullable=False),
    _col("email", "string", "Email", 100),
    _col("phone", "string", "Telefono", 20),
    _col("city", "string", "Ciudad", 50),
    _col("region", "string", "Region", 50),
    _col("segment", "string", "Segmento", 30),
    _col("registered_on", "date", "FechaRegistro"),
))

DIM_PRODUCT = TableSpec("dim_product", (
    _col("product_id", "bigint", "ProductoID", nullable=False),
    _col("name", "string", "Nombre", 100, nullable=False),
    _col("category", "string", "Categoria", 50),
    _col("subcategory", "string", "SubCategoria", 50),
    _col("brand", "string", "Marca", 50),
    _col("unit_cost", "decimal(10,2)", "CostoUnitario"),
    _col("list_price", "decimal(10,2)", "PrecioVenta"),
))

DIM_SELLER = TableSpec("dim_seller", (
    _col("seller_id", "bigint", "VendedorID", nullable=False),
    _col("name", "string", "Nombre", 100, nullable=False),
    _col("email", "string", "Email", 100),
    _col("region", "string", "Region", 50),
    _col("zone", "string", "Zona", 50),
    _col("hired_on", "date", "FechaIngreso"),
))

DIM_DATE = TableSpec("dim_date", (
    _col("date_id", "bigint", "TiempoID", nullable=False),
    _col("calendar_date", "date", "Fecha", nullable=False),
    _col("year", "int", "Anio"),
    _col("quarter", "int", "Trimestre"),
    _col("month", "int", "Mes"),
    _col("month_name", "string", "NombreMes", 20),
    _col("iso_week", "int", "Semana"),
    _col("day_name", "string", "DiaSemana", 20),
    _col("is_weekend", "boolean", "EsFinDeSemana"),
))

FACT_SALES = TableSpec("fact_sales", (
    _col("sale_id", "bigint", "VentaID", nullable=False),
    _col("date_id", "bigint", "TiempoID"),
    _col("customer_id", "bigint", "ClienteID"),
    _col("product_id", "bigint", "ProductoID"),
    _col("seller_id", "bigint", "VendedorID"),
    _col("quantity", "int", "Cantidad"),
    _col("unit_price", "decimal(10,2)", "PrecioUnitario"),
    _col("discount", "decimal(5,2)", "Descuento"),
    _col("cost", "decimal(10,2)", "CostoTotal"),
    _col("revenue", "decimal(10,2)", "IngresoTotal"),
    _col("profit", "decimal(10,2)", "Ganancia"),
), foreign_keys={
    "date_id": "dim_date",
    "customer_id": "dim_customer",
    "product_id": "dim_product",
    "seller_id": "dim_seller",
})

# Load order: dimensions first, then the fact that refers to them.
STAR: tuple[TableSpec, ...] = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_DATE, FACT_SALES)
TABLES: dict[str, TableSpec] = {t.name: t for t in STAR}

# The 31-column analysis table: fact, customer, product, seller and calendar attributes,
# then the three derived columns.
WIDE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("sale_id", "bigint"), ("date_id", "bigint"), ("customer_id", "bigint"),
    ("product_id", "bigint"), ("seller_id", "bigint"), ("quantity", "int"),
    ("unit_price", "double"), ("discount", "double"), ("cost", "double"),
    ("revenue", "double"), ("profit", "double"),
    ("customer_name", "string"), ("customer_region", "string"), ("customer_segment", "string"),
    ("product_name", "string"), ("category", "string"), ("subcategory", "string"),
    ("brand", "string"),
    ("seller_name", "string"), ("seller_region", "string"), ("seller_zone", "string"),
    ("calendar_date", "date"), ("year", "int"), ("quarter", "int"), ("month", "int"),
    ("month_name", "string"), ("day_name", "string"), ("is_weekend", "boolean"),
    ("margin_pct", "double"), ("had_discount", "boolean"), ("year_month", "string"),
)
WIDE_NAMES: tuple[str, ...] = tuple(n for n, _ in WIDE_COLUMNS)


def wide_schema() -> T.StructType:
    return T.StructType([T.StructField(n, _parse(t), True) for n, t in WIDE_COLUMNS])

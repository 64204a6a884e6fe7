import datetime as dt
import os
import tempfile

import pytest

from restock.sources import sales

# Made-up feed lines for the test: one per null token, plus text with blanks and accents.
HEADER = "FechaVenta;ID_Cliente;ID_Producto;Producto;CantidadVendida;Marca;ID_Ruta;Extra"
LINES = [
    "2024-01-02 10:00:00;7;A-1 ; Pan  ñandú ;1.5;NA;3;x",
    "2024-01-03 00:00:00;7;a-1;N/A;NaN;null;NULL;y",
    "None;8;B;;2;Marca;;z",
    "2024-01-04;9;C;Café;-1;M;abc;w",
]


@pytest.fixture()
def csv_dir():
    folder = tempfile.mkdtemp(prefix="restock-csv-test-")
    with open(os.path.join(folder, "feed.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER] + LINES) + "\n")
    return folder


def test_csv_types_null_tokens_and_text(spark, csv_dir):
    rows = sales.load_sales_csv(spark, csv_dir, separator=";").orderBy("fecha_venta").collect()
    assert [r["fecha_venta"] for r in rows] == [
        None,
        dt.datetime(2024, 1, 2, 10),
        dt.datetime(2024, 1, 3),
        dt.datetime(2024, 1, 4),
    ]
    by_time = {r["fecha_venta"]: r for r in rows}
    first = by_time[dt.datetime(2024, 1, 2, 10)]
    assert first["producto_id"] == "A-1 " and first["nombre_producto"] == " Pan  ñandú "
    assert first["cantidad_vendida"] == 1.5 and first["marca"] is None and first["ruta_id"] == 3
    second = by_time[dt.datetime(2024, 1, 3)]
    assert second["nombre_producto"] is None and second["cantidad_vendida"] is None
    assert second["marca"] is None and second["ruta_id"] is None
    assert by_time[None]["nombre_producto"] is None
    assert by_time[dt.datetime(2024, 1, 4)]["ruta_id"] is None
    # Columns the file lacks come out null; unknown columns are dropped.
    assert all(r["vendedor"] is None for r in rows)
    assert "Extra" not in sales.load_sales_csv(spark, csv_dir, separator=";").columns


@pytest.mark.parametrize("kind", [None, "", "CSV", "parquet"])
def test_unknown_source_type_names_the_options(spark, kind):
    params = {} if kind is None else {"data_source_type": kind}
    with pytest.raises(ValueError) as err:
        sales.load_sales_by_type(spark, params)
    assert "csv" in str(err.value) and "sqlserver" in str(err.value)


def test_database_source_needs_a_query(spark):
    with pytest.raises(ValueError):
        sales.load_sales_by_type(spark, {"data_source_type": "sqlserver", "connection_string": "jdbc:x", "query": " "})

import datetime as dt

import pytest

from restock.operators import candidates as C
from restock.plans.context import SalesData
from restock.schema import HISTORY_SCHEMA


def test_statistics_of_lines_are_those_of_the_stored_history(spark):
    """Only the columns that a statistic needs take part in its windows, also where lines share an instant."""
    days = [dt.datetime(2024, 1, day, 12) for day in (1, 9, 20)]
    made_up = [
        (1, "A", days[0], "a", 1.0), (1, "A", days[1], "a", 2.0), (1, "A", days[1], "b", 9.0), (1, "A", days[1], "b", 4.0),
        (1, "B", days[1], None, 3.0), (2, "A", days[0], "c", 5.0), (2, "B", days[0], "d", 6.0), (2, "B", days[2], "d", 7.0),
        (3, "B", days[2], "e", 8.0), (3, "B", days[2], "e", 8.0),
    ]
    rows = [
        {"cliente_id": c, "producto_id": p, "fecha_venta": at, "nombre_producto": name, "cantidad_vendida": q, "marca": name, "sucursal": f"s{i % 3}", "vendedor": f"v{i % 2}"}
        for i, (c, p, at, name, q) in enumerate(made_up)
    ]
    data = SalesData(spark, "", history=spark.createDataFrame([tuple(row.get(c) for c in HISTORY_SCHEMA.names) for row in rows], HISTORY_SCHEMA))
    stored = C.pair_stats(data.slim, data.max_micros), C.product_stats(data.slim), C.customer_base(data.slim)
    for found, expected in zip((data.pair_stats, data.product_stats, data.customer_base), stored):
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
        windows = [line for line in plan if line.lstrip(" :+-").startswith("Window")]
        assert windows and not [line for line in windows if "vendedor" in line or "sucursal" in line]

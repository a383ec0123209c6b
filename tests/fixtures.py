"""A twelve-line order extract, made up for the tests.

It carries a renamed product, half cents, shared product and customer names,
missing months and a zero-revenue month, a rank tie, an accent, a quoted field
with a comma and a doubled quote, a short postal code and unpadded dates.
"""

from __future__ import annotations

from pathlib import Path

HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
    "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
)

ROWS = [
    '1,O-1,1/3/2020,1/7/2020,Standard Class,C-1,Zoé Marin,Consumer,United States,Boston,Massachusetts,2108,East,P-1,Furniture,Tables,"Oak Table, 48"" Round",200.005,2,0.2,-40.125',
    "2,O-1,1/3/2020,1/7/2020,Standard Class,C-1,Zoé Marin,Consumer,United States,Boston,Massachusetts,2108,East,P-2,Furniture,Furnishings,Wall Clock,50.005,1,0,12.5",
    "3,O-2,2/15/2020,2/15/2020,Same Day,C-2,Sam Reed,Corporate,United States,Austin,Texas,73301,Central,P-2,Furniture,Furnishings,Chair Mat,49.99,1,0,10",
    "4,O-2,2/15/2020,2/15/2020,Same Day,C-2,Sam Reed,Corporate,United States,Austin,Texas,73301,Central,P-3,Furniture,Bookcases,Pine Shelf,60,3,0.1,-6",
    "5,O-3,4/1/2020,4/6/2020,Second Class,C-3,Sam Reed,Corporate,United States,Seattle,Washington,98101,West,P-5,Office Supplies,Paper,Copy Paper,0,1,1,-3",
    "6,O-3,4/1/2020,4/6/2020,Second Class,C-3,Sam Reed,Corporate,United States,Seattle,Washington,98101,West,P-5,Office Supplies,Paper,Copy Paper,0,2,1,-6",
    "7,O-4,5/10/2020,5/12/2020,First Class,C-4,Ari Lund,Home Office,United States,Miami,Florida,33101,South,P-4,Furniture,Chairs,Desk Stool,60,1,0,15",
    "8,O-4,5/10/2020,5/12/2020,First Class,C-4,Ari Lund,Home Office,United States,Miami,Florida,33101,South,P-6,Office Supplies,Paper,Copy Paper,25.5,5,0,8",
    "9,O-5,1/9/2021,1/13/2021,Standard Class,C-3,Sam Reed,Corporate,United States,Seattle,Washington,98101,West,P-7,Technology,Phones,Desk Phone,400,2,0,120",
    "10,O-5,1/9/2021,1/13/2021,Standard Class,C-3,Sam Reed,Corporate,United States,Seattle,Washington,98101,West,P-8,Furniture,Furnishings,Lamp,10,1,0,2",
    "11,O-6,2/28/2021,3/4/2021,Standard Class,C-1,Zoé Marin,Consumer,United States,Boston,Massachusetts,2108,East,P-6,Office Supplies,Paper,Copy Paper,14.5,3,0,4",
    "12,O-6,2/28/2021,3/4/2021,Standard Class,C-1,Zoé Marin,Consumer,United States,Boston,Massachusetts,2108,East,P-7,Technology,Phones,Desk Phone,180,1,0.1,45",
]

COLUMNS = HEADER.split(",")


def set_field(row: str, column: str, value: str) -> str:
    """The row with one unquoted field replaced (the quoted product name is never changed)."""
    head, sep, tail = row.partition('"')
    if not sep:
        parts = row.split(",")
        parts[COLUMNS.index(column)] = value
        return ",".join(parts)
    quoted, _, rest = tail.partition('",')
    left = head.rstrip(",").split(",")
    right = rest.split(",")
    idx = COLUMNS.index(column)
    name_idx = COLUMNS.index("Product Name")
    if idx < name_idx:
        left[idx] = value
    else:
        right[idx - name_idx - 1] = value
    return ",".join(left) + ',"' + quoted + '",' + ",".join(right)


def write_raw_csv(directory: Path, rows: list[str] | None = None, name: str = "raw.csv") -> str:
    """Write the extract as a Latin-1 CSV file and return its path."""
    path = directory / name
    path.write_bytes(("\n".join([HEADER, *(rows or ROWS)]) + "\n").encode("latin-1"))
    return str(path)

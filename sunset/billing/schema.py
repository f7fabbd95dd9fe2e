"""The utility-billing schema: tables, declared column types, links and codes.

Integer keys are ``bigint``, type codes ``int``, times ``timestamp_ntz`` and
money ``decimal(18,2)``.  An *owner* is the polymorphic pair
``(object_type_id, object_id)``.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sunset.sources.links import Link

# The twelve tables of the billing database, in catalog order.
TABLES = (
    "reading",
    "sm_usage",
    "contact",
    "tenant",
    "invoice",
    "journal_entry",
    "note",
    "email",
    "invoice_detail",
    "sm_bill",
    "subscription_invoice_detail",
    "subscription_invoice_detail_1",
)

# Declared schema of each table, in stored column order.
DECLARED_DDL = {
    "reading": "reading_id bigint, guid string, logical_unit_id bigint, reading_date timestamp_ntz, "
    "date_imported timestamp_ntz, read_value decimal(14,3)",
    "sm_usage": "sm_usage_id bigint, guid string, reading_id bigint, created_on timestamp_ntz, "
    "usage_amount decimal(14,3)",
    "contact": "contact_id bigint, contact_type_id int, object_type_id int, object_id bigint, "
    "contact_name string, company_name string, first_name string, last_name string, "
    "last_updated_on timestamp_ntz",
    "tenant": "tenant_id bigint, contact_id bigint, object_type_id int, object_id bigint, "
    "from_date timestamp_ntz, to_date timestamp_ntz",
    "invoice": "invoice_id bigint, object_type_id int, object_id bigint, invoice_date timestamp_ntz, "
    "journal_entry_id bigint",
    "journal_entry": "journal_entry_id bigint, object_type_id int, object_id bigint, "
    "journal_entry_date timestamp_ntz, amount decimal(18,2)",
    "note": "note_id bigint, object_type_id int, object_id bigint, last_updated_on timestamp_ntz, "
    "note_text string",
    "email": "email_id bigint, object_type_id int, object_id bigint, email_date timestamp_ntz, "
    "subject string, to_address string, attachment_bytes bigint",
    "invoice_detail": "invoice_detail_id bigint, invoice_id bigint, object_type_id int, object_id bigint, "
    "description string, amount decimal(18,2), created_date timestamp_ntz, updated_date timestamp_ntz, "
    "invoice_date timestamp_ntz",
    "sm_bill": "sm_bill_id bigint, invoice_id bigint, tenant_id bigint, logical_unit_id bigint, "
    "payment_due_date timestamp_ntz",
    "subscription_invoice_detail": "subscription_invoice_detail_id bigint, subscription_id bigint, "
    "invoice_detail_id bigint, invoice_id bigint, amount decimal(18,2), created_on timestamp_ntz, "
    "updated_on timestamp_ntz",
    "subscription_invoice_detail_1": "subscription_invoice_detail_id bigint, subscription_id bigint, "
    "invoice_detail_id bigint, invoice_id bigint, amount decimal(18,2), created_on timestamp_ntz, "
    "updated_on timestamp_ntz",
}

_SIMPLE_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(),
                 "timestamp_ntz": TimestampNTZType()}


def _type(text: str) -> DataType:
    if text.startswith("decimal("):
        precision, scale = text[len("decimal("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[text]


def _schema(ddl: str) -> StructType:
    fields = []
    for part in re.split(r",\s(?=[a-z_0-9]+\s)", ddl):
        name, type_text = part.strip().split(" ", 1)
        fields.append(StructField(name, _type(type_text.strip()), True))
    return StructType(fields)


DECLARED = {name: _schema(ddl) for name, ddl in DECLARED_DDL.items()}

# Each table's key column (the first column; the backup copy repeats keys).
KEY = {name: DECLARED[name].fields[0].name for name in TABLES}

# Owner type codes of the polymorphic (object_type_id, object_id) pair.
ACCOUNT = 1
SERVICE_PROVIDER = 44
COMMUNITY = 49
INVOICE = 71
TENANT_CONTACT = 94

# Contact types known to the type list.
CONTACT_TYPES = ((1, "Client"), (2, "Prospect"), (3, "Closed"))
CLOSED = 3

# A retired community's name starts with this marker.
RETIRED_PREFIX = "ZY"

# The documented references between the tables: child.column > parent.column [owner type].
LINKS = (
    Link("sm_usage", "reading_id", "reading", "reading_id"),
    Link("tenant", "contact_id", "contact", "contact_id"),
    Link("tenant", "object_id", "contact", "contact_id", COMMUNITY),
    Link("invoice", "object_id", "contact", "contact_id", ACCOUNT),
    Link("invoice", "journal_entry_id", "journal_entry", "journal_entry_id"),
    Link("journal_entry", "object_id", "contact", "contact_id", ACCOUNT),
    Link("note", "object_id", "contact", "contact_id", TENANT_CONTACT),
    Link("email", "object_id", "contact", "contact_id", ACCOUNT),
    Link("invoice_detail", "invoice_id", "invoice", "invoice_id"),
    Link("invoice_detail", "object_id", "invoice", "invoice_id", INVOICE),
    Link("sm_bill", "invoice_id", "invoice", "invoice_id"),
    Link("sm_bill", "tenant_id", "tenant", "tenant_id"),
    Link("subscription_invoice_detail", "invoice_detail_id", "invoice_detail", "invoice_detail_id"),
    Link("subscription_invoice_detail", "invoice_id", "invoice", "invoice_id"),
)

# The run's reference instant; every age limit is counted back from it.
AS_OF = datetime(2026, 1, 1)

# Retention ages in years.
READING_YEARS = 2
CONTACT_YEARS = 7
LINE_YEARS = 5

# No purge may delete strictly more than this share of any table.
MAX_DELETE_PCT = 50

# Bill due dates outside (VALID_FROM, VALID_UNTIL) are not trusted to date a line.
VALID_FROM = datetime(1900, 1, 1)
VALID_UNTIL = datetime(2030, 1, 1)

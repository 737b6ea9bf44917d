"""Small extracts with a high density of the edge cases that the jobs must handle.

All values are synthetic. They are sampled from short lists to produce key collisions, duplicate rows, timestamp
ties and timestamps on period boundaries. Keys are skewed: the first in each list gets about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.plans.approvals.productivity import (
    ACCESS_DESK_PATHS,
    ACCESS_DOCUMENT_TYPES,
)
from docketry.plans.equipment.inventory import PARKING_UNIT_TYPES
from docketry.plans.filings.staging import ReserveRules
from docketry.sources.schemas import SCHEMAS, declared_schema
from tests.support import at

BLANK_VALUES = [None, "", "  "]
TEXTS = [
    "Ёж & <Ко>",
    'с "кавычкой", \\',
    "две\nстроки",
    "возврат\r\nкаретки\r",
    "\t",
    " край ",
    "😀 знак",
    "\N{HALFWIDTH WHITE CIRCLE}я",
    "a.b`c",
]
NAMES = ["Иванов И.И.", "иванов и.и.  ", "Ёлкина Е.", "Елкина Е.", "Smith J.", *TEXTS]
ENTERPRISES = ["Орвенталь", "орвенталь", "Север", "Юг", "Запад/Восток=1", "д" * 300]
ACCOUNTS = [f"CN=user {number}" for number in range(25)] + ["cn=user 1", "CN=user 1 "]
EDGE_TIMES = [
    at(text)
    for text in (
        "1900-01-01 00:00:00",
        "1900-01-01 00:00:00.003",
        "2022-11-30 12:00:00",
        "2023-03-12 02:30:00",
        "2023-11-05 01:30:00",
        "2023-12-31 23:59:59.997",
        "2023-12-31 23:59:59.999",
        "2024-01-01 00:00:00",
        "2024-01-25 23:59:59.999999",
        "2024-01-26 00:00:00",
        "2024-01-31 23:59:59.997",
        "2024-01-31 23:59:59.997001",
        "2024-02-01 23:59:59.997",
        "2024-02-02 00:00:00",
        "2024-02-12 00:00:00",
        "2024-02-15 09:00:00",
        "2024-03-01 00:00:00",
    )
]
BUSY_TIMES = [
    at("2023-03-12 00:00"),
    at("2023-08-18 22:00"),
    at("2024-01-10 08:00"),
    at("2024-01-13 08:00"),
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.cards, self.projects, self.filings, self.entities = (
            self.unids(size) for size in (40, 50, 120, 40)
        )
        self.units = self.unids(25)
        roles = self.unids(20)
        self.roles = [*roles, roles[1][:16], roles[2][4:28], "F0", "a.*", "я;"]
        self.entity_names = [
            f"«{a} {b}»"
            for a in ("Луч", "Лучи", "Ёлка", "Елка", "Дом")
            for b in ("А", "Б", "Сервис")
        ]
        self.entity_names += [*TEXTS, "Сервис " * 60, "Сервис " * 60 + "2"]
        self.numbers = ["СГ-1/23", "СГ-11/23", "ВСГ-1/23", "СГ-1/23.Д1", "вх. 3 (б_н)"]
        self.numbers += ["7", "%", " 5 ", "😀1", "к" * 300]

    def unids(self, size: int) -> list[str]:
        ids = [f"{self.random.getrandbits(128):032X}" for _ in range(size)]
        return [*ids, ids[1].lower(), ids[2] + " ", ids[3] + "00"]

    def pick(self, values, odd=BLANK_VALUES):
        draw = self.random.random()
        return (
            self.random.choice(odd)
            if draw < 0.07
            else values[0] if draw < 0.35 else self.random.choice(values)
        )

    def mostly(self, default, *alternatives):
        return (
            default
            if self.random.random() < 0.92
            else self.random.choice([None, *alternatives])
        )

    def time(self, nullable: bool = True) -> datetime | None:
        draw = self.random.random()
        if draw < 0.05 and nullable:
            return None
        if draw < 0.3:
            return self.random.choice(EDGE_TIMES)
        if draw < 0.7:
            offset = timedelta(
                minutes=15 * self.random.randrange(20),
                microseconds=self.random.choice([0, 0, 1, 1999]),
            )
            return self.random.choice(BUSY_TIMES) + offset
        return at("2023-01-01") + timedelta(seconds=self.random.uniform(0, 410 * 86400))

    def link(self) -> dict:
        column_values = {
            "server_name": ["s1", "s2"],
            "dbreplicaid": ["R"],
            "universalid": ["U1", "U2"],
        }
        return {name: self.pick(values) for name, values in column_values.items()}

    def status_event(self) -> dict:
        event_time = self.time()
        delay = timedelta(hours=self.random.choice([0, 24, 25, 900]))
        return {
            "parentdocunids": self.pick(self.cards[:30] + self.projects[:3]),
            "statuscode": self.pick([20, 190, 190, 10, 90], odd=[None]),
            "server_time_at_create": event_time,
            "user_name_creator_fio": self.pick(NAMES),
            "loaded_at": (event_time or self.time(nullable=False)) + delay,
        }

    def resource_card(self) -> dict:
        return {
            "unid": self.random.choice(
                [*self.cards, *self.cards[:1] * 3, *BLANK_VALUES]
            ),
            "resourcetypecode": self.pick(["1", "2", "2", "3", "01", "1  "]),
            "resourcetypename": self.pick(
                ["Склад", "склад", "Не указано", "updates", *TEXTS]
            ),
            "resourcename": self.pick(TEXTS),
            "modified": self.time(),
            **self.link(),
        }

    def equipment(self) -> dict:
        functions = [
            function
            for unit_type in PARKING_UNIT_TYPES
            for function in unit_type.functions
        ]
        return {
            "inventory_number": self.pick(
                [f"ИН-{number}" for number in range(120)] + ["ин-1"]
            ),
            "modified": self.pick(
                [self.time()], odd=[at("2021-06-01"), at("2022-01-31 23:59:59.999")]
            ),
            "last_version": self.pick([1, 0, 0, 2], odd=[None]),
            "delete_mark": self.pick(BLANK_VALUES, odd=["1", "\t", " x"]),
            "category": self.pick(
                [
                    *(unit_type.category for unit_type in PARKING_UNIT_TYPES),
                    "Сеть/Коммутатор",
                ]
            ),
            "function_unit": self.pick([*functions, "Учебный стенд"]),
            "unit": self.pick(TEXTS),
            "status_unit_name": self.pick(["Работает", "Работает", "Ремонт"]),
            "location_unit": self.pick(
                ["Стоянка 1", "Стоянка 1", "стоянка 1", "Склад"]
            ),
            "enterprise_owner_unit": self.pick(
                ENTERPRISES, odd=[*BLANK_VALUES, *TEXTS]
            ),
            **self.link(),
        }

    def legal_entity(self) -> dict:
        return {
            "unid": self.pick(self.entities),
            "predpr": self.pick(ENTERPRISES + ["Без начальника"]),
            "forma": self.pick(
                ["ООО", "АО"], odd=[*BLANK_VALUES, "Филиал", "Иностранное ЮЛ"]
            ),
            "name_jur": self.pick(
                self.entity_names + [f"Без отчета {number}" for number in range(8)]
            ),
            "act": self.mostly("1", "0"),
            "flagcategory": self.mostly("", "2"),
            "positionstr": self.mostly("1", "0"),
            "status": self.mostly("20", "80"),
            "country": self.mostly("Россия", "россия"),
            "codcategory": self.mostly("NA", "NA "),
            **self.link(),
        }

    def filing(self) -> dict:
        year = self.random.choice([2019, 2020, 2021, 2022, 2023, 2023, 2023])
        deadline = datetime(year + 1, 1, 26)
        confirmation_times = [
            deadline + timedelta(microseconds=offset)
            for offset in (-1, 0, -(10**11), 10**11)
        ]
        return {
            "unid": self.random.choice(
                [*self.filings, *self.filings[-3:], *BLANK_VALUES]
            ),
            "type_project": self.mostly(ReserveRules.filing_type, "Акт сверки"),
            "period_date": self.mostly(
                datetime(year, 12, 31, self.random.choice([0, 23])),
                datetime(year + 1, 1, 1),
            ),
            "created": self.time(),
            "statconfirmdate": self.random.choice(
                [*confirmation_times, None, *EDGE_TIMES[:2]]
            ),
            "account_number": self.pick(TEXTS),
            "registration_number": self.pick(self.numbers),
            "initiator_ln_edit": self.pick(ACCOUNTS),
            "initiator_fio": self.pick(NAMES),
            "initiator_path": self.pick(TEXTS),
            **self.link(),
        }

    def filing_party(self) -> dict:
        name = f"{self.random.choice(['ООО', 'АО'])} {self.pick(self.entity_names, odd=[''])}"
        typo_pos = self.random.randrange(len(name))
        mistyped = [
            name.upper(),
            name + "  ",
            name.replace("«", '"'),
            name[:typo_pos] + "ж" + name[typo_pos + 2 :],
            *BLANK_VALUES,
        ]
        return {
            "parentdocunid": self.pick(self.filings),
            "jur_person_name": (
                name if self.random.random() < 0.7 else self.random.choice(mistyped)
            ),
        }

    def org_structure(self) -> dict:
        unit_type = self.pick(["2", "1", "1", "3"], odd=[None, "2 "])
        num_roles = self.random.choice([0, 1, 1, 2, 3 if unit_type == "3" else 12])
        role_ids = [self.pick(self.roles, odd=[""]) for _ in range(num_roles)]
        return {
            "unid": self.random.choice(
                [*(self.roles if unit_type == "3" else self.units), *BLANK_VALUES]
            ),
            "parentdocunid": self.pick(self.units + self.cards),
            "matrixunid": self.mostly(
                self.random.choice([";", ", ", " ", ""]).join(role_ids)
            ),
            "active": self.pick(["1", "1", "1", "0"]),
            "typeunit": unit_type,
            "unitname": self.pick(
                [ReserveRules.head_role, "Кассир", "Сторож", "Водитель"]
            ),
            "acl_staffln": self.random.choice(
                [
                    *ACCOUNTS,
                    *BLANK_VALUES,
                    *(f"CN=rare {number}" for number in range(40)),
                ]
            ),
            "personfio": self.pick(NAMES),
            "stfuid": self.random.choice(
                [*(f"T{number}" for number in range(150)), *BLANK_VALUES * 15]
            ),
            "shortpath": self.pick(
                [
                    *ACCESS_DESK_PATHS,
                    "ОРВ",
                    "ОРВ|СБ",
                    "|ОРВ||",
                    "ОРВ|<Б&Х>\r",
                    *TEXTS[:3],
                ]
            ),
            "unitpredpr": self.pick(ENTERPRISES),
            **self.link(),
        }

    def approval(self) -> dict:
        return {
            "unid": self.random.choice([*self.projects, *BLANK_VALUES]),
            "type_project": self.pick(
                [*ACCESS_DOCUMENT_TYPES[:3], ACCESS_DOCUMENT_TYPES[1].lower()]
            ),
            "registration_number": self.pick(self.numbers),
            "created": self.time(),
            "statconfirmdate": self.time(),
            **self.link(),
        }

    def approval_index(self) -> dict:
        return {"id": self.random.randrange(160)}

    def visa(self) -> dict:
        words = self.random.choices(
            [*self.numbers, *TEXTS, "сг-1/23", " "], k=self.random.randrange(5)
        )
        return {
            "mostparentdocunid": self.pick(self.projects[:45] + self.cards[:2]),
            "author_fio": self.pick(NAMES),
            "author_ln_edit": self.pick(ACCOUNTS),
            "currentlevel": self.pick([1, 1, 2, 10], odd=[None]),
            "created": self.time(),
            "comment_text": self.mostly("".join(words)),
        }


TABLE_SIZES = {
    "status_event": 900,
    "resource_card": 70,
    "equipment": 600,
    "legal_entity": 120,
    "filing": 200,
    "filing_party": 260,
    "org_structure": 260,
    "approval": 150,
    "approval_index": 220,
    "visa": 700,
}


def write_extracts(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all ten extracts as Parquet. Extracts missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(declared_schema(name))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    tables = {}
    for name, size in TABLE_SIZES.items():
        rows = [{"id": row_id, **getattr(generator, name)()} for row_id in range(size)]
        if name in ("status_event", "visa", "filing_party"):
            rows += generator.random.choices(rows, k=size // 8)
        generator.random.shuffle(rows)
        tables[name] = rows
    return tables

"""Synthetic landing files for the import tests. Many are intentionally corrupt or malformed."""

from fieldbook.sources.schemas import COLUMNS
from tests.support import at
from tests.workbook_files import build_text_rows_xml, xlsx

STAFF_HEADER = "mgr_id,first_name,last_name,is_reviewer\n"
TIMECARD_HEADER = "Job Id,MGR-ID,out stamp,\r\n"

# (max length, nullable, default) per column. Unlisted columns are nullable, with no length limit or default.
COLUMN_RULES = {
    ("managers", "mgr_id"): (None, False, None),
    ("managers", "first_name"): (8, True, None),
    ("managers", "last_name"): (None, False, "O'Neil \\ none"),
    ("managers", "is_reviewer"): (None, True, "0"),
    ("rate_cards", "card_id"): (None, False, None),
    ("rate_cards", "rollup_type"): (2, True, "W"),
    ("job_export", "bonus_pay"): (None, True, "0.00"),
}


def target_columns():
    targets = {
        name: COLUMNS[name]
        for name in ("job_export", "timecards", "rate_cards", "managers")
    }
    return [
        (
            table,
            ordinal,
            column,
            data_type,
            *COLUMN_RULES.get((table, column), (None, True, None)),
        )
        for table, columns in (
            targets | {"load_totals": {"feed": "string", "n_rows": "bigint"}}
        ).items()
        for ordinal, (column, data_type) in enumerate(columns.items(), 1)
    ][::-1]


class ImportFixtureBuilder:
    """Collects files and the manifest entries that load them."""

    def __init__(self):
        self.files, self.manifest = {}, []

    def send(
        self,
        path,
        content,
        target_table,
        file_type="csv",
        before=None,
        after=None,
        remote=False,
    ):
        """Add a file and its manifest entry. If ``content`` is None, add only the manifest entry."""
        if content is not None:
            self.files[f"far/{path}" if remote else path] = (
                content.encode() if isinstance(content, str) else content
            )
        folder, slash, name = path.rpartition("/")
        entry = (
            f"feed {name}",
            name,
            folder + slash or None,
            file_type,
            remote,
            f"far/{folder}{slash}",
            target_table,
        )
        self.manifest.append((len(self.manifest) + 1, *entry, before, after))
        return self

    def tables(self):
        files = [
            (path, at(f"2000-11-{10 + len(path) % 2}"), content)
            for path, content in self.files.items()
        ]
        return {
            "import_manifest": self.manifest[::-1],
            "landing_files": files,
            "target_columns": target_columns(),
        }


def tables():
    builder = ImportFixtureBuilder()
    count_sql = "INSERT INTO load_totals SELECT 'seen', count(*) FROM {}"
    staff_sheet = [
        STAFF_HEADER.strip().split(","),
        [],
        ["1", " Bo "],
        ["70", "😀" * 8, "a,\nb", "1"],
    ]
    job_template = '{},1,10,{},2000-11-01,,2000-11-20 10:00:00,locked,"",x"y," a,""b""\\\r\n\r\nc "'
    job_template += ",-0.5,,007,1.10,1,2,3,{},,,00123,"
    job_lines = [
        job_template.format(900, 1, "1" * 30),
        "",
        job_template.format(900, "", ""),
        job_template.format("", 2, ""),
    ]
    export_csv = "\r\n".join(["\N{BOM}header", *job_lines])
    builder.send(
        "a/staff.csv", STAFF_HEADER + "1,Al,,1\n2,Kim,x,\n1,Ann,y,1", "managers"
    )
    builder.send(
        "a/staff.xlsx",
        xlsx(build_text_rows_xml(staff_sheet)),
        "managers",
        "XLSX",
        after=count_sql.format("managers"),
    )
    builder.send(
        "a/_hidden.csv",
        TIMECARD_HEADER + "1,1,2000-04-02 02:30:00,2000-11-14\r\n,,,\r\n",
        "timecards",
    )
    csv_with_blank_lines = (
        TIMECARD_HEADER + "\n\n2,2,2000-11-14,2000-11-14 10:00:00\n\n"
    )
    builder.send("a/[x]* 100%+{y}.gz", csv_with_blank_lines, "timecards", "txt")
    builder.send(
        "a/staff.csv",
        None,
        "managers",
        before="truncate table Managers",
        after=count_sql.format("timecards"),
    )
    builder.send(
        "a/staff.csv",
        None,
        "managers",
        before="TRUNCATE TABLE managers",
        after=count_sql.format("nowhere"),
    )
    builder.send("a/staff.csv", None, "managers", before=" \n", after="")
    builder.send(
        "b/staff.csv",
        STAFF_HEADER + ',toolongname,,x\n3,a,b\n3,a,b,1,\n \n""\n4,"cut',
        "managers",
    )
    builder.send("b/staff.csv", None, "managers", before="TRUNCATE TABLE managers")
    builder.send("b/staff.csv", None, "managers", before="TRUNCATE TABLE nowhere")
    builder.send("b/gone.csv", None, "managers", before="TRUNCATE TABLE nowhere")
    builder.send(
        "b/empty.csv",
        "",
        "load_totals",
        after="INSERT INTO load_totals SELECT feed, n_rows FROM load_totals",
    )
    builder.send("b/empty.csv", None, "timecards")
    builder.send("b/empty.csv", None, "timecards", "xlsx")
    builder.send("b/empty.csv", None, None)
    builder.send("b/header.xlsx", "\ufeff\n" + TIMECARD_HEADER, "timecards", "xlsx ")
    builder.send("b/header.xlsx", None, "Timecards", before="TRUNCATE TABLE timecards")
    numbers = [
        "+1",
        " 1",
        "1.0",
        "1e3",
        "١",
        "9223372036854775808",
        "-9223372036854775808",
        '"1\n"',
        "-",
        "00",
    ]
    times = [
        "2000-02-30",
        "2000-2-3",
        "2000-02-03T10:00:00",
        "2000-02-03 24:00:00",
        "2000-02-03 10:00",
        "0000-01-01",
    ]
    lines = [f"{number},,," for number in numbers] + [
        f",,{time},2000-02-29" for time in times
    ]
    builder.send("c/times.csv", TIMECARD_HEADER + "\n".join(lines), "timecards")
    amounts = ["1.234", ".5", "9999999.99", "10000000", "-0.1", '"1,5"']
    invalid_cards = "".join(f"1,,,,,,,,{amount},2147483648,SSS\n" for amount in amounts)
    builder.send("c/cards.csv", "h\n" + invalid_cards, "rate_cards")
    valid_cards = "7,1,10,1,1,2,3,4.5,6,,\n" * 2 + "8,,,,,,,,,1,s "
    builder.send("c/cards.txt", "h\n" + valid_cards, "rate_cards", remote=True)
    builder.send("c/cards.csv", None, "rate_cards", remote=True)
    builder.send("jobs", export_csv, "job_export")
    builder.send("c/jobs.csv", export_csv + "\n1,2", "job_export", remote=True)
    builder.send("c/nothing.csv", "", "job_export", remote=True)
    builder.send(
        "d/wide.v2.dat",
        xlsx(build_text_rows_xml([["a", "", "c"], ["1"], ["", "", "", "", "5"]])),
        "timecards",
        "xls",
    )
    builder.send("d/blank.xlsx", xlsx(build_text_rows_xml([[""]])), "timecards", "xlsx")
    builder.send(
        "d/cut.xlsx", xlsx(build_text_rows_xml(staff_sheet))[:-30], "managers", "xlsx"
    )
    builder.send(
        "d/torn.xlsx",
        xlsx(build_text_rows_xml(staff_sheet * 200) + "<row>"),
        "managers",
        "xlsx",
    )
    builder.send("d/../a/staff.csv", None, "managers")
    builder.send("a/", None, "managers")
    builder.manifest.append(
        (2**62, None, None, None, "csv", False, None, "managers", None, None)
    )
    builder.files["d/unlisted copy.csv"] = builder.files["a/staff.csv"]
    return builder.tables()

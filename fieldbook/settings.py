"""Business rules shared across jobs and used as their parameter defaults."""

from datetime import datetime

# Default as-of timestamp. It is fixed so that reports on a snapshot are reproducible.
AS_OF = datetime(2000, 11, 15, 14, 30)

# Each exported job in this survey records one error, attributed to the manager in its user_loc_id.
QUALITY_SURVEY_ID = 5731

# Finished job statuses, and the hold status that counts as finished when the rate card's release flag is set.
FINISHED_STATUSES = ("finalized", "client finalized", "emailed", "locked")
RELEASABLE_STATUS = "hold b"

# Rollup type of a rate card that covers every wave of its survey.
ALL_WAVES_ROLLUP = "s"

# Sentinel wave ID for surveys without waves; a null wave ID is equivalent.
NO_WAVE = -1

# Deduplication lookback: skip an exported job if a stored match's due date is less than this many days old.
LOOKBACK_DAYS = 94

# Maximum lengths of the job table's contact columns, in code points.
CONTACT_WIDTHS = {"phone1": 20, "phone2": 20, "shopper_state": 30}

# Rows per batch when writing to an SQL database.
DATABASE_BATCH_ROWS = 2000

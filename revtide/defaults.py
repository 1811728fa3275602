"""Default reporting dates for jobs.

Jobs never read the system clock, so reruns over the same tables are reproducible.
"""

from datetime import date, datetime

AS_OF = date(2025, 12, 31)
NOW = datetime(2026, 1, 1, 12)
# Six months before AS_OF, so that predictions can be backtested against actual outcomes.
SCORING_CUTOFF = date(2025, 6, 30)

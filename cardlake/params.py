"""Parameters of the scheduled runs of the parameterized queries."""

ZIP_CODE = "36044"
YEAR, MONTH = 2019, 12
TRANSACTION_TYPE = "food"
BRANCH_STATE = "PA"
SSN = 100288317
CARD_NUMBER = "4000794183182323"
RANGE_START, RANGE_END = "20191201", "20200131"

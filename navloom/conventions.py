"""Market conventions and business thresholds used as defaults across the analytics modules."""

# Annual risk-free rate, trading days per year and value-at-risk confidence level.
RISK_FREE_RATE = 0.065
TRADING_DAYS = 252
VAR_CONFIDENCE = 0.95

# Minimum history for per-fund statistics and the rolling window size, both in trading days.
MIN_HISTORY_DAYS = 30
ROLLING_DAYS = 90

# Minimum instalments to count as a regular investor, and the payment gap above which a regular
# investor is flagged as at risk.
MIN_INSTALMENTS = 6
AT_RISK_GAP_DAYS = 35

# Minimum and maximum plausible expense ratio, in percent.
EXPENSE_RATIO_RANGE = (0.1, 2.5)

RUPEES_PER_CRORE = 10_000_000

# Transaction types for fund inflows and outflows. A SIP (systematic investment plan) transaction
# is a recurring instalment.
SIP = "SIP"
LUMPSUM = "Lumpsum"
REDEMPTION = "Redemption"
PURCHASE_TYPES = (SIP, LUMPSUM)
FLOW_TYPES = (SIP, LUMPSUM, REDEMPTION)

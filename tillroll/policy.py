"""Default values for the store's business rules. Each can be overridden by a job argument."""

HOME_MARKET = "USA"

# Inactivity thresholds, measured from the last purchase. Each is used by different reports.
CHURN_MONTHS = 6
INACTIVE_MONTHS = 3
IDLE_DAYS = 180

# A customer counts as new for this many months after their first purchase.
NEW_CUSTOMER_MONTHS = 6

# Reaching either threshold makes a customer a VIP.
VIP_MIN_SPEND = 100
VIP_MIN_PURCHASES = 13

# Inclusive lower bounds of the "mid" and "high" lifetime value bands.
VALUE_BAND_EDGES = (60, 100)

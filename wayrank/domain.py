"""Domain constants for the travel site: target classes, categorical values and action groups."""

LABEL = "country_destination"
SEED = 42
TOP_K = 5

# The twelve classes in label index order, which is also the order of stored probability vectors.
DESTINATIONS = (
    "AU",
    "CA",
    "DE",
    "ES",
    "FR",
    "GB",
    "IT",
    "NDF",
    "NL",
    "PT",
    "US",
    "other",
)

# Display names of the classes.
DESTINATION_NAMES = {
    "US": "United States",
    "FR": "France",
    "IT": "Italy",
    "GB": "United Kingdom",
    "ES": "Spain",
    "DE": "Germany",
    "CA": "Canada",
    "AU": "Australia",
    "NL": "Netherlands",
    "PT": "Portugal",
    "NDF": "No Destination Found",
    "other": "Other Country",
}

# Categorical string columns in the user tables.
USER_CATEGORIES = (
    "gender",
    "signup_method",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
)

# User columns that can leak the label and must be excluded from the feature table.
LEAKAGE_COLUMNS = ("date_first_booking", "timestamp_first_active")

# Placeholder the site records when a user did not provide a value.
UNKNOWN_CATEGORY = "-unknown-"

# Values of action_detail that indicate booking intent.
BOOKING_DETAILS = (
    "booking_request",
    "payment_instruments",
    "payment_methods",
    "pending",
    "reservations",
    "at_checkpoint",
    "apply_reservation",
    "change_or_alter",
    "instant_book",
)

# Values of action that count as searches and as review views.
SEARCH_ACTIONS = ("search_results", "search", "ajax_search_filter")
REVIEW_ACTIONS = ("reviews", "listing_reviews")

# Canonical category values expected by the production model.
GENDERS = ("MALE", "FEMALE", "OTHER")
SIGNUP_METHODS = ("basic", "facebook", "google")
DEVICE_TYPES = (
    "Android App Unknown Phone/Tablet",
    "Android Phone",
    "Android Tablet",
    "Chromebook",
    "Connected TV",
    "Desktop (Other)",
    "iPad",
    "iPhone",
    "Linux Desktop",
    "Mac Desktop",
    "SmartTV",
    "Tablet",
    "Windows Desktop",
    "Windows Phone",
)

# The production model's six input features.
SERVING_NUMBERS = ("age", "total_actions", "total_time")
SERVING_CATEGORIES = ("gender", "signup_method", "device_type")

"""Column names and constants shared across the library."""

ID = "id"
AMOUNT = "amount"
LABEL = "class_label"

COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
FEATURES = (*COMPONENTS, AMOUNT)
REQUIRED_COLUMNS = (*FEATURES, LABEL)
CANONICAL_COLUMNS = (ID, *REQUIRED_COLUMNS)

# The corresponding field names in CSV headers and scoring requests.
AMOUNT_FIELD = "Amount"
LABEL_FIELD = "Class"
FEATURE_FIELDS = (*(name.upper() for name in COMPONENTS), AMOUNT_FIELD)
REQUIRED_FIELDS = (*FEATURE_FIELDS, LABEL_FIELD)
CANONICAL_FIELDS = (ID, *REQUIRED_FIELDS)
COLUMN_TO_FIELD = dict(zip(CANONICAL_COLUMNS, CANONICAL_FIELDS))

LOGISTIC = "logistic"
BOOSTED_DEPTH = "boosted_depth"
BOOSTED_LEAVES = "boosted_leaves"
MODEL_FAMILIES = (LOGISTIC, BOOSTED_DEPTH, BOOSTED_LEAVES)

# Evaluation metric names, as recorded in runs and manifests.
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "avg_precision")

# The stages of a registered model version.
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"

# A transaction is flagged as fraud at this probability or above.
DECISION_THRESHOLD = 0.5

DEFAULT_SEED = 42

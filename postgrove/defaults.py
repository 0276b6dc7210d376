"""Default job settings."""

STOP_LANGUAGES = ("en", "it")
MIN_TOKEN_LENGTH = 5

# Hash buckets per feature vector for sample runs, standard runs and full runs over raw dumps.
SAMPLE_FEATURES = 20
NUM_FEATURES = 8192
LARGE_FEATURES = 131072

# Terms that appear in fewer posts than this get zero weight.
MIN_DOC_FREQ = 5

SLICE_SIZES = (1_000, 10_000, 100_000, 1_000_000)

K = 10
K_CANDIDATES = tuple(range(10, 101, 10))
MAX_ITER = 20
SEED = 1

TOP_N = 10

# Stored posts and users are partitioned into ranges of 2**48 ids. For Snowflake-style ids, with a
# millisecond timestamp above the low 22 bits, each range covers a little under a day.
ID_RANGE_BITS = 48

CAPTURE_LANGUAGE = "it"
CAPTURE_FILE_BYTES = 50 * 1024 * 1024

# Streams process a backlog in micro-batches of this size, checkpointing after each.
STREAM_BATCH_BYTES = 256 * 1024**3

"""tubehouse: a Spark-native harvest-and-warehouse engine for video-channel data.

Landed API response pages (channels, upload listings, videos, comment threads,
playlists) and documents exported from an older document store are turned into
four typed warehouse tables and answered with DataFrame queries.  Every job is a
lazy Spark plan: nothing is collected to the driver, and all ordering that the
source API implies is carried as columns.
"""

__all__ = ["schemas", "session"]

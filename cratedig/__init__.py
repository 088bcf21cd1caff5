"""cratedig: a Spark-native catalogue pipeline for music-streaming metadata.

The package turns landed API responses and raw landing rows (artists, albums,
songs, audio features) into typed, deduplicated, normalised catalogue tables
and computes exact distribution profiles per album, artist and genre.

Sub-packages:

* ``functions`` -- column expressions (id re-keying, cell typing, dates, folding)
* ``sources``   -- landing-table loaders and file sinks
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- named jobs over a folder of landing tables
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

"""roundlens: round-based match telemetry analytics on Spark.

The library turns decoded replay telemetry (per-tick player state and game
events, one replay file per match) into one labelled game-state row per kill,
then trains, evaluates and applies a gradient-boosted model of each round's
T win probability. Every step is a Spark DataFrame job keyed on the match key
``demo_file``; nothing is collected to the driver except model-sized results.

Sub-packages:

* ``sources``   - declared schemas, table scans, CSV hand-off, work folders.
* ``functions`` - column expressions (side names, site codes, round clock).
* ``operators`` - DataFrame-to-DataFrame steps: timeline, kill joins,
  features, metrics and model fitting.
* ``plans``     - composite jobs: kill snapshots, match dataset, analytics,
  model training and scoring, incremental refresh.
* ``streaming`` - Structured Streaming build of snapshots as replays arrive.
"""

__version__ = "0.2.0"

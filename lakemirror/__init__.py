"""lakemirror: replicate data lake trees and Delta tables, and prove the copies match.

Everything is a Spark DataFrame job:

* ``sources``    read the inputs: job lists, storage listings, Delta commit logs and data rows,
                 either from tables that hold them or straight from storage.
* ``functions``  column expressions shared by the operators (path cleaning, text keys, sketches).
* ``operators``  the building blocks: job resolution, sync planning and copying, Delta log
                 replay, snapshot counts, comparisons, transfer and tool-log reports.
* ``plans``      named, ready-to-run queries over a folder of input tables.
* ``streaming``  the same reports maintained incrementally with Structured Streaming.
"""

__version__ = "0.1.0"

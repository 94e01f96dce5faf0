"""hirescope: job-posting analytics on Apache Spark.

The package turns stored search-result pages and posting messages into a
clean posting table and answers hiring questions over it: how many companies
recruit, which recruit most, which job field leads, and how postings spread
over months and days.

Layout:

* ``schemas``    -- the declared table and message schemas.
* ``functions``  -- Column -> Column building blocks (dates, links, ids,
  title classification, JSON payloads, text normalisation).
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, reports, card
  extraction, sketches, similarity, graph clustering, sampling, models).
* ``sources``    -- table scans with schema checks, sinks, the work area.
* ``plans``      -- batch jobs over a folder of tables, one per question.
* ``streaming``  -- Structured Streaming jobs over the posting topic.

Every function takes the caller's ``SparkSession`` or DataFrames, returns a
lazy DataFrame and never collects data to the driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few steps that run Python on executors (page parsing, Unicode helpers)
# are pickled with their code, so workers need no installed copy of this
# package; shipping it with --py-files works as well.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""talentscope: cleaning and reporting on applicant tables with Spark.

Subpackages:

* ``functions``  - Column expressions (text, field rules, labels).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``sources``    - reading tables, JDBC, exporting and previewing.
* ``plans``      - composed jobs and ready-to-run queries over a folder.
* ``streaming``  - the same jobs over Structured Streaming.
"""

__version__ = "0.1.0"

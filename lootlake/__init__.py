"""lootlake: a Spark warehouse for game-activity feeds.

Raw CSV feeds from several console platforms (games, achievements, unlock
history, players, price quotes and owned-game libraries) are unioned into
bronze tables, cleaned and typed into silver tables, and modelled into a gold
star schema of dimensions, bridges, a flat game view and an unlock fact.
Reports, data-quality checks, incremental loads and streaming jobs are built
on the same operators.  Everything runs as Spark DataFrame plans.
"""

__version__ = "0.1.0"

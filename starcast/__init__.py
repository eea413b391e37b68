"""starcast: star-rating prediction on Spark DataFrames.

The package predicts the 1-5 star rating a user would give a business:

* item-based collaborative filtering with Pearson weights and cold-start
  fallbacks (``starcast.plans.item_cf``),
* boosted regression trees over user and business profile features
  (``starcast.plans.model_based``),
* a weighted blend of the two (``starcast.plans.hybrid``),

plus the data work around them: cleansing of raw reviews and uploads,
current profiles, upserts, frequent-itemset mining, evaluation and streaming
maintenance of the statistics the predictors use.

Every operator is a function from DataFrames to DataFrames, so the whole
computation stays one lazy Spark plan that Catalyst and adaptive execution
optimise; nothing is collected to the driver.
"""

__version__ = "0.1.0"

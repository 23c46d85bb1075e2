-- Each labelled row with its margin and predicted label.
-- with: labelled_scores
SELECT * EXCLUDE (status_forecast) FROM labelled_scores

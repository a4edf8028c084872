SELECT *, (filled - feature_mean) / feature_scale AS z
FROM {{ feature_values }} JOIN segment_model USING (feature)

SELECT *
FROM (VALUES ('0-17', 0, 18), ('18-29', 18, 30), ('30-44', 30, 45), ('45-59', 45, 60),
             ('60-74', 60, 75), ('75+', 75, 120)) buckets(bucket, first_age, end_age)

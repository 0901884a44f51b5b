"""DataFrame transformations shared by the jobs.

They assume heavy skew: a single key may account for a third of all rows. Window partitions are
always bounded in size by the calendar or by a slice, and joins keep hot keys splittable.
"""

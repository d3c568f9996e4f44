"""Building blocks over the airing log and the uploads: current airings, category sums, cleaning, calendar, assembly."""

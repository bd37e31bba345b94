"""Tests for the repository list and weather API jobs."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean
from urllib.parse import parse_qsl, urlsplit

from pagemill.plans.apis import repositories, weather
from pagemill.sources.warehouse import Warehouse
from tests.support.awkward import ResponseLogBuilder
from tests.support.dataset import assert_rows, group_by_key, write_tables
from tests.support.values import decode, get_json_path, encode


def first_responses_by_key(data, kind, key=lambda url: url):
    return {
        key(response.url): decode(response.body)
        for response in reversed(data.good(kind))
    }


def number(payload, *path):
    value = get_json_path(payload, *path, of=int | float)
    return None if value is None else float(value)


def place(*coordinates):
    if not all(
        re.fullmatch(r"-?[0-9.]+(e-[0-9]+)?", str(value)) for value in coordinates
    ):
        return None
    return tuple(
        Decimal(str(c)).quantize(Decimal("1e-7"), ROUND_HALF_UP) for c in coordinates
    )


def requested_place(url):
    query_params = dict(parse_qsl(urlsplit(url).query))
    return place(query_params.get("lat"), query_params.get("lon"))


def readings(data):
    for response in data.good("weather"):
        payload = decode(response.body)
        coordinates = requested_place(response.url)
        temp = number(payload, "main", "temp")
        if coordinates and max(map(abs, coordinates)) <= 180 and temp is not None:
            yield response.seq, response.fetched_at, *coordinates, get_json_path(
                payload, "name"
            ), temp


def test_repositories_are_numbered_in_order(spark, data):
    payloads = first_responses_by_key(data, "repos")
    expected = []
    for user in {row.username for row in data.code_accounts} - {None}:
        repos = (
            get_json_path(
                payloads, f"https://api.code.example/users/{user}/repos", of=list
            )
            or []
        )
        names = [
            repo["name"] for repo in repos if get_json_path(repo, "name") is not None
        ]
        expected += [
            (user, n, name, name.title()) for n, name in enumerate(names, start=1)
        ]
    assert_rows(repositories.repo_list_export(spark, data.path), expected)


def test_export_overwrites_only_requested_accounts(spark, tmp_path):
    root = tmp_path / "warehouse"
    for run, repos_by_user in enumerate(
        [{"ann": ["b", "a"], "bob": ["c"], "cy": ["d"]}, {"bob": [], "cy": ["я"]}]
    ):
        log = ResponseLogBuilder()
        for user, names in repos_by_user.items():
            log.add(
                "repos",
                f"https://api.code.example/users/{user}/repos",
                [{"name": n} for n in names],
            )
        data = write_tables(tmp_path / f"run{run}", responses=log.rows)
        repositories.repo_list_export(
            spark, data.path, usernames=list(repos_by_user), warehouse=str(root)
        )

    stored = Warehouse(spark, str(root))["repo_lists"].read()
    assert_rows(stored, [("ann", ["b", "a"]), ("bob", []), ("cy", ["я"])])
    lines = [
        line
        for file in root.rglob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert ["b", "a"] in [json.loads(line)["names"] for line in lines]


def test_geocodes_cities_and_looks_up_temperature(spark, data):
    geocode_by_url = first_responses_by_key(data, "geocode")
    weather_by_coordinates = first_responses_by_key(data, "weather", requested_place)
    expected = []
    for city in {row.city for row in data.cities} - {None}:
        payload = geocode_by_url.get(
            f"http://api.weather.example/geo/1.0/direct?q={encode(city)}&lang=ru"
        )
        lat = number(payload, 0, "lat")
        lon = number(payload, 0, "lon")
        reading = place(lat, lon) and weather_by_coordinates.get(place(lat, lon))
        expected.append(
            (
                city,
                lat,
                lon,
                get_json_path(reading, "name"),
                number(reading, "main", "temp"),
            )
        )
    assert_rows(weather.city_weather_lookup(spark, data.path), expected)
    assert_rows(weather.geocode(spark, data.path), [row[:3] for row in expected])


def test_weather_lookup_with_explicit_cities(spark, awkward):
    result = weather.city_weather_lookup(
        spark, awkward.path, cities=["Орёл", "Atlantis"]
    )
    assert_rows(
        result,
        [("Орёл", 52.9, 36.0, "Орёл", -3.0), ("Atlantis", None, None, None, None)],
    )


def test_weather_readings_and_daily_summary(spark, data):
    assert_rows(weather.weather_readings(spark, data.path), readings(data))
    expected = []
    for key, rows in group_by_key(
        readings(data), lambda row: (*row[2:4], row[1].date())
    ).items():
        temps = [row[-1] for row in rows]
        expected.append(
            (*key, rows[-1][-2], len(rows), min(temps), max(temps), fmean(temps))
        )
    assert_rows(weather.weather_daily_summary(spark, data.path), expected)
